SELECT r.race_id, r.horse_slug,
    coalesce(stddev_samp(p.race_distance), 0) AS distance_variance,
    coalesce(min(p.race_distance) FILTER (p.won = 1), 1000) AS optimal_distance_min,
    coalesce(max(p.race_distance) FILTER (p.won = 1), 2400) AS optimal_distance_max,
    if(r.original_weight IS NULL, NULL, avg(p.original_weight)) AS weight_carried_avg,
    CASE WHEN weight_carried_avg > 0 THEN r.original_weight - weight_carried_avg
         WHEN r.original_weight IS NOT NULL THEN 0 END AS weight_vs_avg,
    coalesce(weight_vs_avg, 0) * coalesce(r.race_distance, 1400) / 1400 AS weight_relative_x_distance
FROM runs r
LEFT JOIN runs p ON p.horse_slug = r.horse_slug AND p.location = r.location
    AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
GROUP BY r.race_id, r.horse_slug, r.original_weight, r.race_distance
