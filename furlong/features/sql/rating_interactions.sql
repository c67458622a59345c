WITH rates AS (
    SELECT *, elo::DOUBLE / 1200 AS r,
        round(1e4 * jockey_wins / greatest(jockey_runs, 1)) / 1e4 AS j,
        round(1e4 * trainer_wins / greatest(trainer_runs, 1)) / 1e4 AS t,
        round(1e4 * jockey_places / greatest(jockey_runs, 1)) / 1e4 AS j_placed,
        round(1e4 * trainer_places / greatest(trainer_runs, 1)) / 1e4 AS t_placed
    FROM records
)
SELECT race_id, horse_slug, r * j AS elo_x_jockey_win_rate, r * t AS elo_x_trainer_win_rate,
    j * t AS jockey_wr_x_trainer_wr, j_placed * t_placed AS jockey_place_x_trainer_place,
    r * coalesce(original_weight, 55) / 55 AS weight_x_elo,
    ((j > 0.15 OR t > 0.15) AND win_odds > 10) IS TRUE AS connection_longshot,
    if(horse_runs = 0, 0.5 + 0.3 * t + 0.2 * j, NULL) AS debutant_predicted_ability,
    CASE WHEN horse_runs = 0 THEN 1.0 WHEN horse_runs <= 3 THEN 0.7 WHEN horse_runs <= 6 THEN 0.4
         ELSE 0.1 END::DOUBLE AS debutant_uncertainty_score
FROM rates
