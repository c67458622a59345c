SELECT r.race_id, r.horse_slug, r.position AS final_position, count(p.id) AS total_races,
    coalesce(round(1e4 * sum(abs(p.position - 3)) / count(p.id)) / 1e4, 3.5)
        AS horse_model_pos_error,
    round(1e2 * sum(abs(p.position_800m - p.position)) / count(p.position_800m)) / 1e2
        AS pos_volatility_800,
    1 AS phase1_attempt, 2 AS phase2_attempt
FROM runs r
LEFT JOIN runs p ON p.horse_slug = r.horse_slug AND p.location = r.location
    AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
GROUP BY r.race_id, r.horse_slug, r.position
