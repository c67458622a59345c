WITH categorised AS (
    SELECT horse_slug, 'location' AS dimension, location AS category FROM runs
    UNION ALL
    SELECT horse_slug, 'track_category', track_category FROM runs
    UNION ALL
    SELECT horse_slug, 'running_style',
        CASE WHEN position_800m IS NULL THEN 'unknown'
             WHEN position_800m <= 0.2 * field THEN 'leader'
             WHEN position_800m <= 0.4 * field THEN 'on_pace'
             WHEN position_800m <= 0.6 * field THEN 'midfield'
             WHEN position_800m <= 0.8 * field THEN 'off_pace' ELSE 'closer' END
    FROM runs
)
SELECT dimension, category, count(*) AS records, count(DISTINCT horse_slug) AS horses,
    round(1e4 * count(*) / (SELECT count(*) FROM runs)) / 100 AS pct,
    rank() OVER (PARTITION BY dimension ORDER BY count(*) DESC)::INT AS size_rank
FROM categorised
GROUP BY dimension, category
