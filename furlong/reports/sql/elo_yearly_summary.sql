SELECT coalesce(season::VARCHAR, 'all') AS period, count(*) AS records,
    count(DISTINCT horse_slug) AS horses, min(elo_after) AS min_elo, max(elo_after) AS max_elo,
    avg(elo_after)::DOUBLE AS avg_elo, stddev_samp(elo_after) AS stddev_elo
FROM (SELECT *, year(race_date) AS season FROM horse_elo_ratings)
GROUP BY ROLLUP (season)
