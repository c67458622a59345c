WITH called AS (SELECT *, p400 - position AS gain FROM called_runs WHERE p400 IS NOT NULL)
SELECT r.race_id, r.horse_slug,
    count(*) FILTER (p.gain <= -2) AS fader_count,
    count(*) FILTER (p.gain >= 3) AS closer_count,
    count(*) FILTER (p.p400 <= 2) AS front_count,
    round(1e4 * fader_count / count(*)) / 1e4 AS fader_rate,
    round(1e4 * closer_count / count(*)) / 1e4 AS closer_rate,
    round(1e4 * front_count / count(*)) / 1e4 AS front_rate,
    coalesce(round(1e3 * sum(p.gain) / count(*)) / 1e3, 0) AS avg_improvement_from_400m,
    coalesce((1 - avg(p.p400) / 10) * (1 + greatest(avg(p.gain) / 5, 0)), 0) AS front_closer_score,
    count(*) >= 3 AND fader_count >= 0.3 * count(*) AS is_historical_fader
FROM called r
LEFT JOIN called p ON p.horse_slug = r.horse_slug AND p.location = r.location
    AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
GROUP BY r.race_id, r.horse_slug
