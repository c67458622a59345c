SELECT race_id,
    class LIKE '%maiden%' OR class LIKE '%mdn%' AS is_maiden_race,
    regexp_matches(class, 'group|g1|g2|g3') AS is_group_race,
    class LIKE '%listed%' AS is_listed_race,
    regexp_matches(class, 'handicap|hcp|bm\d|0 - \d|rest\. \d')
        OR (regexp_matches(class, '^class \d') AND NOT regexp_matches(class, 'set weights|sw'))
        AS is_handicap_race,
    CASE WHEN regexp_matches(class, '2[- ]?y(ear)?[- ]?o') THEN '2yo'
         WHEN regexp_matches(class, '3[- ]?y(ear)?[- ]?o') THEN '3yo'
         ELSE 'open' END AS age_restriction,
    CASE WHEN contains(class, 'fillies') AND contains(class, 'mares') THEN 'fillies_mares'
         WHEN contains(class, 'fillies') THEN 'fillies' WHEN contains(class, 'mares') THEN 'mares'
         ELSE 'open' END AS sex_restriction,
    CASE WHEN race_distance < 1200 THEN 'sprint' WHEN race_distance < 1600 THEN 'mile'
         WHEN race_distance < 2000 THEN 'middle' ELSE 'staying' END AS distance_range
FROM (SELECT *, lower(race_class) AS class FROM races)
