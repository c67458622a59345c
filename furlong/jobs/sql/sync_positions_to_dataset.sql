WITH scraped AS (
    SELECT race_id, horse_slug, any_value(position_800m ORDER BY id) AS at_800,
        any_value(position_400m ORDER BY id) AS at_400
    FROM race_results GROUP BY race_id, horse_slug
),
synced AS (
    SELECT *, coalesce(position_800m, at_800) AS p800, coalesce(position_400m, at_400) AS p400,
        count(*) OVER (PARTITION BY race_id) AS field
    FROM race_training_dataset LEFT JOIN scraped USING (race_id, horse_slug)
)
SELECT race_id, horse_slug, p800 AS position_800m, p400 AS position_400m,
    (p800 IS DISTINCT FROM synced.position_800m)::INT
        + (p400 IS DISTINCT FROM synced.position_400m)::INT AS filled_values,
    p800 - final_position AS pos_improvement_800_finish,
    CASE WHEN p800 IS NULL THEN 'unknown' WHEN p800 <= 0.2 * field THEN 'leader'
         WHEN p800 <= 0.4 * field THEN 'on_pace' WHEN p800 <= 0.6 * field THEN 'midfield'
         WHEN p800 <= 0.8 * field THEN 'off_pace' ELSE 'closer' END AS running_style
FROM synced
