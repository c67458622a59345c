WITH points AS (
    SELECT *,
        round(1e4 * horse_wins / greatest(horse_runs, 1))::INT * 0.01 AS w,
        round(1e4 * horse_places / greatest(horse_runs, 1))::INT * 0.01 AS p,
        1500 + 5 * w + 2 * least(horse_runs, 50) + if(p > 50, 50, 0)
            + CASE track_category WHEN 'Metro' THEN 50 WHEN 'Provincial' THEN 25 ELSE 0 END AS exact
    FROM records
)
SELECT race_id, horse_slug, round(least(greatest(exact, 1200), 2000))::INT AS horse_elo,
    horse_runs = 0 AS is_elo_default
FROM points
