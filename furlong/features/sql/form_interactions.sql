WITH ranged AS (
    SELECT *, CASE WHEN race_distance < 1200 THEN 1 WHEN race_distance < 1600 THEN 2
                   WHEN race_distance < 2000 THEN 3 ELSE 4 END AS trip
    FROM graded_runs
),
earlier AS (
    SELECT r.id, r.class_rating, min(r.race_date - p.race_date) AS gap,
        last(p.class_rating ORDER BY p.race_date, p.race_id) AS last_class,
        list(p.won) FILTER (p.track = r.track) AS at_track,
        list(p.won) FILTER (p.trip = r.trip) AS at_trip,
        sum(p.won) FILTER (p.track_condition = r.track_condition) AS going_wins
    FROM ranged r
    LEFT JOIN ranged p ON p.horse_slug = r.horse_slug AND p.location = r.location
        AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
    GROUP BY r.id, r.class_rating
),
inputs AS (
    SELECT *, round(1e4 * placed_weight / full_weight) / 1e4 AS momentum,
        round(percent_rank() OVER (PARTITION BY race_id ORDER BY elo), 4) AS rated,
        rank() OVER (PARTITION BY race_id ORDER BY coalesce(win_odds, 999)) AS priced
    FROM weighted_records JOIN earlier USING (id)
)
SELECT race_id, horse_slug,
    momentum * CASE WHEN gap IS NULL THEN 0.5 WHEN gap <= 14 THEN 1 WHEN gap <= 28 THEN 0.9
        WHEN gap <= 42 THEN 0.8 WHEN gap <= 60 THEN 0.6 WHEN gap <= 90 THEN 0.4
        ELSE 0.2 END AS form_x_freshness,
    momentum * class_rating / 100 AS form_x_class,
    coalesce(round(1e4 * list_sum(at_track) / len(at_track))
        * round(1e4 * list_sum(at_trip) / len(at_trip)) / 1e8, 0) AS track_wr_x_distance_wr,
    (class_rating < last_class AND win_odds > 10) IS TRUE AS class_drop_longshot,
    if(rated > 0.7 AND priced > 3, 0.8, if(rated > 0.5 AND priced > 5, 0.5, 0.2))::DOUBLE
        AS against_grain_score,
    (if(len(at_track) >= 5, 0.3, 0) + if(len(at_trip) >= 5, 0.5, 0)
        + if(going_wins >= 2, 0.2, 0))::DOUBLE AS specialization_score,
    if(horse_runs = 0, round(1e4 * jockey_wins / greatest(jockey_runs, 1)) / 1e4, NULL)
        AS debutant_x_jockey_wr,
    if(horse_runs = 0, round(1e4 * trainer_wins / greatest(trainer_runs, 1)) / 1e4, NULL)
        AS debutant_x_trainer_wr
FROM inputs
