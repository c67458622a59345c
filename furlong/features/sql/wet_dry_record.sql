WITH graded AS (
    SELECT *, lower(track_condition) AS going,
        CASE WHEN going ^@ 'firm' OR going ^@ 'good 1' OR going ^@ 'good 2' THEN 1
             WHEN going ^@ 'good 3' OR going ^@ 'good 4' THEN 3
             WHEN going ^@ 'good' THEN 2
             WHEN going ^@ 'soft 5' OR going ^@ 'soft 6' OR going ^@ 'yielding' THEN 4
             WHEN going ^@ 'soft' OR going ^@ 'wet' THEN 5
             WHEN going ^@ 'heavy 8' THEN 6
             WHEN going ^@ 'heavy' THEN 7
             ELSE 3 END AS grade
    FROM runs WHERE track_condition IS NOT NULL
)
SELECT r.race_id, r.horse_slug, r.grade AS track_condition_numeric, r.grade >= 5 AS is_wet_track,
    count(*) FILTER (p.grade >= 5) AS horse_wet_track_runs,
    count(*) FILTER (p.grade <= 3) AS horse_dry_track_runs,
    coalesce(round(1e4 * sum(p.won) FILTER (p.grade >= 5) / horse_wet_track_runs) / 1e4, 0)
        AS horse_wet_track_win_rate,
    coalesce(round(1e4 * sum(p.won) FILTER (p.grade <= 3) / horse_dry_track_runs) / 1e4, 0)
        AS horse_dry_track_win_rate,
    horse_wet_track_win_rate - horse_dry_track_win_rate AS wet_dry_preference_score,
    if(is_wet_track, if(wet_dry_preference_score > 0, 0.8, -0.3),
                     if(wet_dry_preference_score < 0, 0.5, -0.1))::DOUBLE AS weather_condition_match
FROM graded r
LEFT JOIN graded p ON p.horse_slug = r.horse_slug AND p.location = r.location
    AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
GROUP BY r.race_id, r.horse_slug, r.grade
