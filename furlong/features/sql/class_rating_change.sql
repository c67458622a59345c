SELECT race_id, horse_slug, class_rating,
    lag(class_rating) OVER (PARTITION BY horse_slug, location ORDER BY race_date, race_id)
        AS prev_class_rating,
    coalesce(class_rating - prev_class_rating, 0) AS class_change,
    class_change < 0 AS class_drop,
    class_change > 0 AS class_rise
FROM graded_runs
