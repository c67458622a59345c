SELECT r.race_id, r.horse_slug,
    r.barrier / r.field AS barrier_x_total_runners,
    count(p.id) AS horse_barrier_group_starts,
    coalesce(round(1e4 * sum(p.won) / count(p.id)) / 1e4, 0) AS horse_barrier_group_win_rate,
    if(r.race_distance <= 0, 0, 200 * r.barrier / r.race_distance) AS barrier_x_distance,
    if(r.track_direction = 'clockwise', 1, -1) * (1 - r.barrier / r.field) AS barrier_x_direction
FROM runs r
LEFT JOIN runs p ON p.horse_slug = r.horse_slug AND p.location = r.location AND p.draw = r.draw
    AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
WHERE r.barrier IS NOT NULL
GROUP BY r.race_id, r.horse_slug, r.barrier, r.field, r.race_distance, r.track_direction
