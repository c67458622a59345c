SELECT r.race_id, r.horse_slug,
    if(t.position_200m < 50, t.position_200m, NULL) AS sectional_position_200m,
    if(t.position_400m < 50, t.position_400m, NULL) AS sectional_position_400m,
    if(t.position_800m < 50, t.position_800m, NULL) AS sectional_position_800m,
    if(t.finish_position < 50, t.finish_position, NULL) AS position_at_end,
    t.sectional_400m, t.sectional_800m,
    sectional_position_400m - sectional_position_800m AS position_change_800_400,
    sectional_position_400m - r.position AS position_change_400_finish,
    if(r.p800 < 50, r.p800 - r.position, NULL) AS best_late_improvement,
    round(1e4 * if(sectional_position_800m > r.field, 0, r.field - sectional_position_800m)
        / nullif(r.field - 1, 0)) / 1e4 AS early_speed_rating,
    round(1e4 * greatest(r.field - r.position, 0) / nullif(r.field - 1, 0)) / 1e4
        AS finish_speed_rating,
    f.figure AS speed_rating,
    0.5 * closing + 0.3 * sustained + if(style IN ('off_pace', 'closer'), 0.2, 0)
        AS closing_power_score
FROM styled_runs r
LEFT JOIN figured_runs f USING (id)
LEFT JOIN timings t ON t.race_id = r.race_id AND t.horse_number::VARCHAR = r.horse_number
    AND t.finish_position IS NOT NULL
