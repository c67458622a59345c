WITH surges AS (
    SELECT r.id,
        round(1e2 * sum(p.p400) FILTER (p.p400 < 50) / count(*) FILTER (p.p400 < 50)) / 1e2
            AS late_place,
        round(1e2 * sum(p.p800 - p.position) FILTER (p.p800 < 50) / count(*) FILTER (p.p800 < 50))
            / 1e2 AS surge
    FROM called_runs r
    LEFT JOIN called_runs p ON p.horse_slug = r.horse_slug AND p.location = r.location
        AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
    GROUP BY r.id
),
described AS (
    SELECT *, coalesce(race_distance, 1200) AS trip,
        list_position(['inner', 'middle', 'outer'], draw) AS third,
        regexp_matches(track_condition, '^(firm|good)', 'i')
            AND NOT regexp_matches(track_condition, '^good [34]', 'i') AS is_firm,
        regexp_matches(track_condition, '^(soft|yielding|wet|heavy)', 'i') AS is_soft
    FROM styled_runs JOIN surges USING (id)
)
SELECT race_id, horse_slug, late_place AS avg_pos_400m, surge AS avg_late_surge,
    CASE style WHEN 'leader' THEN 'leading' WHEN 'on_pace' THEN 'prominent'
        WHEN 'off_pace' THEN 'back' WHEN 'closer' THEN 'back' ELSE style END AS speed_map_position,
    (style <> 'unknown')::DOUBLE AS with_running_style,
    CASE style
        WHEN 'leader' THEN if(trip <= 1200, 1, if(trip <= 1600, 0.75, 0.4))
        WHEN 'on_pace' THEN if(trip <= 1400, 0.8, if(trip <= 2000, 0.7, 0.55))
        WHEN 'midfield' THEN 0.6
        WHEN 'off_pace' THEN if(trip >= 1800, 0.7, 0.55)
        WHEN 'closer' THEN if(trip >= 2000, 1, if(trip >= 1600, 0.85, 0.5))
        ELSE 0.5 END::DOUBLE AS running_style_x_distance_bucket,
    CASE style
        WHEN 'leader' THEN if(race_distance < 1200, 0.9, if(race_distance < 1600, 0.7, 0.5))
        WHEN 'on_pace' THEN if(race_distance BETWEEN 1200 AND 1800, 0.85, 0.5)
        WHEN 'midfield' THEN 0.7
        WHEN 'closer' THEN if(race_distance >= 2000, 0.95, if(race_distance >= 1600, 0.85, 0.5))
        ELSE 0.5 END::DOUBLE AS running_style_distance_fit,
    coalesce(CASE style WHEN 'leader' THEN [1, 0.6, 0.3] WHEN 'on_pace' THEN [0.9, 0.8, 0.5]
                 WHEN 'off_pace' THEN [0.5, 0.6, 0.7] WHEN 'closer' THEN [0.5, 0.6, 0.7] END[third],
             if(style = 'midfield', 0.6, 0.5))::DOUBLE AS barrier_vs_run_style,
    coalesce(early::DOUBLE / nullif(field, 1) * trip / 1200, 0.5) AS historical_early_pos_x_distance,
    coalesce(gain, 0)::DOUBLE AS historical_late_improvement,
    coalesce(gain, 0)::DOUBLE AS avg_late_improvement,
    (speed_map_position = 'back' AND gain > 2) IS TRUE AS strong_closer_flag,
    coalesce(if(is_firm, [0.15, 0.1, 0][third], 0) + if(is_soft, [0, 0, 0.08][third], 0)
        + if(race_distance > 2000, [0.1, 0.05, 0][third], 0), 0)::DOUBLE
        AS barrier_track_condition_advantage
FROM described
