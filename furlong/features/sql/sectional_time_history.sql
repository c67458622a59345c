WITH timed AS (
    SELECT r.horse_slug, r.race_date, t.*,
        avg(t.sectional_400m) OVER (PARTITION BY r.race_id) AS field_400m
    FROM runs r
    JOIN timings t ON t.race_id = r.race_id AND t.horse_number::VARCHAR = r.horse_number
    WHERE t.finish_position <= 20
    QUALIFY t.position_800m IS NOT NULL
)
SELECT r.race_id, r.horse_slug, avg(p.position_200m) AS avg_pos_200m,
    avg(p.sectional_400m) AS avg_sectional_400m, avg(p.sectional_800m) AS avg_sectional_800m,
    avg(p.cumulative_800m) AS avg_cumulative_800m,
    stddev_samp(p.sectional_400m) AS sectional_time_consistency,
    avg(p.sectional_800m - p.sectional_400m) AS early_vs_mid_pace_change,
    avg(p.field_400m - p.sectional_400m) AS historical_speed_vs_field
FROM timed r
LEFT JOIN timed p ON p.horse_slug = r.horse_slug
    AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
GROUP BY r.race_id, r.horse_slug
