WITH grouped AS (
    SELECT *, lower(track_condition) AS going,
        CASE WHEN going ^@ 'soft' THEN 'soft' WHEN going ^@ 'heavy' THEN 'heavy'
             WHEN going ^@ 'synthetic' OR going ^@ 'all weather' THEN 'synthetic'
             WHEN going IS NOT NULL THEN 'good' END AS kind
    FROM runs
)
SELECT r.race_id, r.horse_slug, r.kind AS condition_group,
    count(*) FILTER (p.kind = r.kind) AS condition_runs,
    if(condition_runs < 2, 0, avg(p.won) FILTER (p.kind = r.kind) - avg(p.won))
        AS track_condition_advantage,
    count(*) FILTER (p.won = 1 AND p.track_condition = r.track_condition) AS track_condition_wins
FROM grouped r
LEFT JOIN grouped p ON p.horse_slug = r.horse_slug AND p.location = r.location
    AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
WHERE r.kind IS NOT NULL
GROUP BY r.race_id, r.horse_slug, r.kind
