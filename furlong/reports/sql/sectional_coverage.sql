WITH located AS (
    SELECT e.*, coalesce(location, 'no_race') AS country,
        EXISTS (
            SELECT 1 FROM timings t
            WHERE t.race_id = e.race_id AND lower(trim(e.horse_name, ' '))
                = lower(trim(replace(t.horse_name, '&#39;', ''''), ' '))
        ) AS is_named
    FROM race_results e LEFT JOIN card USING (race_id)
)
SELECT coalesce(country, 'all') AS location, count(*) AS results,
    count(*) FILTER (position_800m < 50) AS has_800m,
    count(*) FILTER (position_400m < 50) AS has_400m,
    round(1e3 * has_800m / nullif(results, 0)) / 10 AS pct_800m,
    round(1e3 * has_400m / nullif(results, 0)) / 10 AS pct_400m,
    count(*) FILTER (position_800m IS NULL AND is_named) AS name_matches
FROM located
GROUP BY ROLLUP (country)
