WITH pairs AS (
    SELECT r.race_id, r.horse_slug, p.p400, p.p400 - p.position AS gain, p.race_distance AS metres,
        if(p.field > 1, p.p800 * 4 <= p.field, NULL)::INT AS began_fast,
        abs(p.p800 - p.position) AS moved
    FROM called_runs r
    LEFT JOIN called_runs p ON p.horse_slug = r.horse_slug AND p.location = r.location
        AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
)
SELECT race_id, horse_slug,
    round(1e4 * sum(began_fast) / count(began_fast)) / 1e4 AS early_speed_pct,
    round(1e4 * sum((gain > 0)::INT) / count(gain)) / 1e4 AS strong_finish_pct,
    round(1e2 * sum(moved) / count(moved)) / 1e2 AS pos_volatility_800,
    round(stddev_samp(gain), 4) AS finishing_kick_consistency,
    round(1e4 * count(*) FILTER (metres <= 1200 AND gain <= -2)
        / greatest(count(*) FILTER (metres <= 1200), 1)) / 1e4 AS sprint_fader_rate,
    round(1e4 * count(*) FILTER (metres > 2000 AND p400 <= 2)
        / greatest(count(*) FILTER (metres > 2000), 1)) / 1e4 AS staying_leader_rate
FROM pairs
GROUP BY race_id, horse_slug
