WITH marks AS (
    SELECT race_id, location, if(race_distance = 1650, 1600, race_distance) AS d,
        CASE WHEN location <> 'HK'
                THEN if(d % 200 = 0 AND d BETWEEN 1000 AND 3200, [d - 800, d - 400], NULL)
             WHEN d IN (1000, 1200) THEN [400, 800] WHEN d IN (1400, 1600) THEN [800, 1200]
             WHEN d IN (1800, 2000) THEN [1200, 1600] WHEN d = 2200 THEN [1200, 2000]
             WHEN d = 2400 THEN [1600, 2000] END AS metres
    FROM card
),
offers AS (
    SELECT e.id, t.horse_number AS number,
        checkpoints[metres[1] // 200] AS at_800, checkpoints[metres[2] // 200] AS at_400,
        CASE WHEN lower(trim(replace(t.horse_name, '&#39;', ''''), ' '))
                = lower(trim(e.horse_name, ' ')) THEN 'name'
             WHEN location = 'HK' AND t.horse_number
                = try_cast(regexp_replace(e.horse_number, '\D', '', 'g') AS INT) THEN 'number'
             END AS way
    FROM race_results e JOIN timings t USING (race_id) JOIN marks USING (race_id)
),
best AS (
    SELECT id,
        min({'way': way, 'number': number, 'place': at_800}) FILTER (at_800 < 50) AS for_800,
        min({'way': way, 'number': number, 'place': at_400}) FILTER (at_400 < 50) AS for_400
    FROM offers WHERE way IS NOT NULL GROUP BY id
)
SELECT id, coalesce(e.position_800m, for_800.place) AS position_800m,
    coalesce(e.position_400m, for_400.place) AS position_400m,
    if(e.position_800m IS NULL, for_800.way, 'original') AS source_800m,
    if(e.position_400m IS NULL, for_400.way, 'original') AS source_400m
FROM race_results e LEFT JOIN best USING (id)
