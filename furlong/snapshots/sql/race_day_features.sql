WITH history AS (SELECT * FROM runs WHERE race_date < DATE '2026-02-01'),
declared AS (
    SELECT * FROM race_results JOIN races USING (race_id)
    WHERE horse_slug IS NOT NULL AND finish_status = 'ACCEPTED' AND race_date >= DATE '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY race_id, horse_slug ORDER BY id) = 1
),
looked_up AS (
    SELECT race_id, horse_slug,
        (SELECT count(*) FROM history WHERE horse_slug = d.horse_slug) AS total_races,
        (SELECT round(list_avg(list(position ORDER BY race_date DESC, race_id DESC)[:5]), 2)
         FROM history WHERE horse_slug = d.horse_slug) AS last_5_avg_position,
        (d.race_date - (SELECT max(race_date) FROM history WHERE horse_slug = d.horse_slug))::INT
            AS days_since_last_race,
        coalesce((SELECT round(1e4 * sum(won) / count(*)) / 1e4 FROM history
                  WHERE jockey_slug = d.jockey_slug), 0) AS jockey_win_rate,
        coalesce((SELECT round(1e4 * sum(won) / count(*)) / 1e4 FROM history
                  WHERE trainer_slug = d.trainer_slug), 0) AS trainer_win_rate,
        coalesce((SELECT round(1e4 * sum(won) / count(*)) / 1e4 FROM history
                  WHERE jockey_slug = d.jockey_slug AND horse_slug = d.horse_slug), 0)
            AS jockey_horse_win_rate,
        coalesce((SELECT elo_after FROM horse_elo_ratings
                  WHERE horse_slug = d.horse_slug AND race_date < DATE '2026-02-01'
                  ORDER BY race_date DESC, race_id DESC LIMIT 1), 1200)::DECIMAL(10, 2)
            AS current_elo
    FROM declared d
)
SELECT *, rank() OVER (PARTITION BY race_id ORDER BY current_elo DESC) AS elo_rank_in_race,
    count(*) OVER (PARTITION BY race_id) AS field_size
FROM looked_up
