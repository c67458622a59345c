WITH parsed AS (
    SELECT *, lower(race_class) AS class,
        list_max(regexp_extract_all(class, '(?:bm|benchmark)\s*([5-9])\d', 1))::INT AS tens,
        list_min(regexp_extract_all(class, '(?:group |g)([1-3])', 1))::INT AS pattern_group,
        CASE WHEN pattern_group IS NOT NULL THEN pattern_group
             WHEN class LIKE '%listed%' THEN 4
             WHEN class LIKE '%open%' THEN 5
             WHEN tens IS NOT NULL THEN [17, 14, 10, 8, 6][tens - 4]
             WHEN class LIKE '%maiden%' THEN 20
             ELSE 15 END AS rung
    FROM runs
)
SELECT race_id, horse_slug, rung AS class_level_numeric,
    lag(race_id) OVER career AS prev_race_id,
    (rung < lag(rung) OVER career) IS TRUE AS is_stepping_up,
    (rung > lag(rung) OVER career) IS TRUE AS is_stepping_down
FROM parsed
WINDOW career AS (PARTITION BY horse_slug, location ORDER BY race_date, race_id)
