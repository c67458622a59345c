SELECT horse_slug, string_agg(DISTINCT location, ',' ORDER BY location) AS locations,
    count(DISTINCT location) > 1 AS is_cross_region_horse,
    coalesce(min(race_distance) FILTER (won = 1), 1000) AS optimal_distance_min,
    coalesce(max(race_distance) FILTER (won = 1), 2400) AS optimal_distance_max,
    coalesce(stddev_samp(race_distance), 0) AS distance_variance,
    count(*) FILTER (won = 1 AND is_metro) AS metro_wins_count,
    max(race_date) FILTER (won = 1 AND is_metro) AS last_metro_win
FROM runs
GROUP BY horse_slug
