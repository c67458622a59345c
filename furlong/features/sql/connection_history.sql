WITH together AS (
    SELECT race_id, horse_slug,
        if(jockey_slug IS NULL, NULL, count(*) OVER with_horse) AS horse_runs,
        if(jockey_slug IS NULL, NULL, count(nullif(won, 0)) OVER with_horse) AS horse_wins,
        if(jockey_slug || trainer_slug IS NULL, NULL, count(*) OVER with_stable) AS stable_runs,
        if(jockey_slug || trainer_slug IS NULL, NULL, count(nullif(won, 0)) OVER with_stable)
            AS stable_wins
    FROM runs
    WINDOW
        with_horse AS (PARTITION BY horse_slug, location, jockey_slug ORDER BY race_date, race_id
                       GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        with_stable AS (PARTITION BY jockey_slug, trainer_slug ORDER BY race_date, race_id
                        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT race_id, horse_slug,
    horse_runs AS jockey_horse_connection_races, horse_wins AS jockey_horse_connection_wins,
    round(1e4 * horse_wins / greatest(horse_runs, 1)) / 1e4 AS jockey_horse_connection_win_rate,
    horse_runs >= 3 AND horse_wins > 0.2 * horse_runs AS strong_jockey_connection,
    stable_runs AS jockey_trainer_connection_races, stable_wins AS jockey_trainer_connection_wins,
    round(1e4 * stable_wins / greatest(stable_runs, 1)) / 1e4 AS jockey_trainer_connection_win_rate,
    stable_runs >= 5 AND stable_wins > 0.15 * stable_runs AS strong_trainer_connection,
    list_sum([0, 0.5 * jockey_horse_connection_win_rate, 0.3 * jockey_trainer_connection_win_rate,
              0.1 * strong_jockey_connection::INT, 0.1 * strong_trainer_connection::INT])
        AS total_connection_score
FROM together
