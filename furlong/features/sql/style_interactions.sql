WITH usual AS (
    SELECT r.race_id, r.horse_slug, r.draw, r.race_distance, r.track_direction,
        nullif(r.field, 1) AS rivals,
        round(1e2 * sum(p.position_800m) / count(p.position_800m))::INT * 0.01 AS a
    FROM runs r
    LEFT JOIN runs p ON p.horse_slug = r.horse_slug AND p.location = r.location
        AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
    WHERE r.barrier IS NOT NULL AND r.race_distance IS NOT NULL AND r.position_800m IS NOT NULL
    GROUP BY ALL
),
styled AS (
    SELECT *, list_position(['inner', 'middle', 'outer'], draw) AS third,
        CASE WHEN a <= 0.2 * rivals THEN 1 WHEN a <= 0.35 * rivals THEN 2
             WHEN a <= 0.55 * rivals THEN 3 WHEN a <= 0.75 * rivals THEN 4
             WHEN a > 0.75 * rivals THEN 5 ELSE 6 END AS style
    FROM usual
)
SELECT race_id, horse_slug,
    ['leader', 'on_pace', 'midfield', 'off_pace', 'closer', 'unknown'][style] AS running_style,
    ([1, 0.5, 0, -0.5, -1, 0][style] * if(track_direction = 'clockwise', 1, -1))::DOUBLE
        AS running_style_x_direction,
    CASE running_style WHEN 'leader' THEN [1, 0.5, 0.2][third]
        WHEN 'on_pace' THEN [0.8, 0.7, 0.4][third]
        WHEN 'closer' THEN [0.4, 0.5, 0.6][third] ELSE 0.5 END::DOUBLE AS running_style_x_barrier,
    CASE running_style WHEN 'closer' THEN -0.3
        WHEN 'leader' THEN if(race_distance < 1200, 0.8, if(race_distance < 1600, 0.5, 0.2))
        ELSE 0 END::DOUBLE AS leader_advantage_score
FROM styled
