WITH observed AS (
    SELECT finish_position, unnest(checkpoints) AS place,
        unnest(range(200, 3000, 200))::INT AS checkpoint_m,
        CASE WHEN race_distance <= 1200 THEN 'sprint' WHEN race_distance <= 1600 THEN 'mile'
             WHEN race_distance <= 2000 THEN 'middle' ELSE 'staying' END AS distance_band
    FROM timings JOIN races USING (race_id)
    WHERE finish_position <= 20 AND race_distance IS NOT NULL
)
SELECT distance_band, checkpoint_m, count(*) AS runners,
    if(min(place) < max(place) AND min(finish_position) < max(finish_position),
       corr(place, finish_position), NULL) AS correlation,
    count(*) FILTER (place = 1) AS leaders,
    avg((finish_position = 1)::INT) FILTER (place = 1) AS leader_win_rate
FROM observed
WHERE place < 50
GROUP BY distance_band, checkpoint_m
