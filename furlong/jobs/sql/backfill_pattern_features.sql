WITH profiles AS (
    SELECT horse_name AS profile_name, count(*) AS timed,
        count(*) FILTER (position_400m - finish_position <= -2) AS faded,
        count(*) FILTER (position_400m - finish_position >= 3) AS closed,
        count(*) FILTER (position_400m <= 2) AS led
    FROM timings JOIN races USING (race_id)
    WHERE position_400m IS NOT NULL AND finish_position IS NOT NULL
    GROUP BY horse_name
)
SELECT DISTINCT ON (id) race_id, horse_slug, profile_name, coalesce(faded, 0) AS fader_count,
    coalesce(round(1e4 * faded / timed) / 1e4, 0) AS fader_rate,
    coalesce(round(1e4 * closed / timed) / 1e4, 0) AS closer_rate,
    coalesce(round(1e4 * led / timed) / 1e4, 0) AS front_rate,
    (timed >= 3 AND faded >= 0.3 * timed) IS TRUE AS is_historical_fader
FROM race_training_dataset
LEFT JOIN profiles ON lower(trim(profile_name, ' ')) = lower(trim(horse_name, ' '))
ORDER BY timed DESC, profile_name
