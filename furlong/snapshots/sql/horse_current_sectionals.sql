WITH kept AS (
    SELECT r.horse_slug, t.*
    FROM recent_runs r
    JOIN (SELECT *, avg(sectional_400m) OVER (PARTITION BY race_id) AS field_400m FROM timings) t
        ON t.race_id = r.race_id AND t.horse_number::VARCHAR = r.horse_number
    WHERE r.horse_back <= 10 AND t.sectional_400m IS NOT NULL
)
SELECT horse_slug, count(sectional_400m) AS timed_runs, avg(position_200m) AS avg_pos_200m,
    avg(sectional_400m) AS avg_sectional_400m, avg(sectional_800m) AS avg_sectional_800m,
    avg(cumulative_800m) AS avg_cumulative_800m,
    stddev_samp(sectional_400m) AS sectional_time_consistency,
    avg(sectional_800m - sectional_400m) AS early_vs_mid_pace_change,
    avg(field_400m - sectional_400m) AS historical_speed_vs_field
FROM (SELECT DISTINCT horse_slug FROM runs) LEFT JOIN kept USING (horse_slug)
GROUP BY horse_slug
