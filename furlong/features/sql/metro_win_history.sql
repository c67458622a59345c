SELECT r.race_id, r.horse_slug,
    count(*) FILTER (p.position = 1) AS metro_wins_count,
    (metro_wins_count > 0)::INT AS has_won_at_metro,
    round(1e4 * metro_wins_count / nullif(count(p.id), 0)) / 1e4 AS metro_win_rate,
    (r.race_date - max(p.race_date) FILTER (p.position = 1))::INT AS days_since_metro_win
FROM starts r
LEFT JOIN starts p ON p.horse_slug = r.horse_slug AND p.is_metro
    AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
WHERE r.position < 50
GROUP BY r.race_id, r.horse_slug, r.race_date
