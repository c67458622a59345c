WITH timed AS (
    SELECT r.race_id, r.horse_slug, r.race_date, m.margin_400m, m.margin_800m,
        if(t.sectional_400m > 0, t.sectional_800m / t.sectional_400m, NULL) AS slowing,
        (coalesce(t.position_200m, t.position_400m) - 1) / nullif(r.field - 1, 0) AS jump
    FROM runs r
    JOIN timings t ON t.race_id = r.race_id AND t.horse_number::VARCHAR = r.horse_number
    LEFT JOIN (SELECT DISTINCT * FROM races_derived_sectional_margins) m
        ON m.race_id = t.race_id AND m.horse_number = t.horse_number
    WHERE t.finish_position <= 20
)
SELECT r.race_id, r.horse_slug,
    avg(p.margin_400m) AS hist_margin_400m_avg, avg(p.margin_800m) AS hist_margin_800m_avg,
    avg(p.margin_800m - p.margin_400m) AS hist_margin_gain_800_to_400,
    avg(p.slowing) AS hist_deceleration_ratio,
    avg(p.jump) AS hist_break_bias, stddev_samp(p.jump) AS hist_break_consistency
FROM timed r
LEFT JOIN timed p ON p.horse_slug = r.horse_slug
    AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
GROUP BY r.race_id, r.horse_slug
