WITH moves AS (
    SELECT horse_name, race_distance AS metres, position_400m AS place,
        position_400m - finish_position AS gain
    FROM timings JOIN races USING (race_id)
    WHERE horse_name IS NOT NULL AND gain IS NOT NULL
)
SELECT horse_name, count(*) AS total_sectional_races,
    count(*) FILTER (gain <= -2) AS fader_count,
    count(*) FILTER (gain >= 3) AS closer_count,
    count(*) FILTER (place <= 2) AS front_count,
    round(1e4 * fader_count / count(*)) / 1e4 AS fader_rate,
    round(1e4 * closer_count / count(*)) / 1e4 AS closer_rate,
    round(1e4 * front_count / count(*)) / 1e4 AS front_rate,
    count(*) >= 3 AND fader_count >= 0.3 * count(*) AS is_historical_fader,
    round(1e3 * sum(gain) / count(*)) / 1e3 AS avg_improvement_from_400m,
    (1 - avg(place) / 10) * (1 + greatest(avg(gain) / 5, 0)) AS front_closer_score,
    round(1e4 * count(*) FILTER (metres <= 1200 AND gain <= -2)
        / greatest(count(*) FILTER (metres <= 1200), 1)) / 1e4 AS sprint_fader_rate,
    round(1e4 * count(*) FILTER (metres > 2000 AND place <= 2)
        / greatest(count(*) FILTER (metres > 2000), 1)) / 1e4 AS staying_leader_rate
FROM moves
GROUP BY horse_name
