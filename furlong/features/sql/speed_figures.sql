SELECT r.race_id, r.horse_slug, r.finish_time AS raw_time_seconds, r.figure AS speed_figure,
    avg(p.figure) AS avg_speed_figure, max(p.figure) AS best_speed_figure
FROM figured_runs r
LEFT JOIN figured_runs p ON p.horse_slug = if(r.figure IS NULL, NULL, r.horse_slug)
    AND p.location = r.location AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
GROUP BY ALL
