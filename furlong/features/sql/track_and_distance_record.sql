WITH ranged AS (
    SELECT *, CASE WHEN race_distance < 1200 THEN 1 WHEN race_distance < 1600 THEN 2
                   WHEN race_distance < 2000 THEN 3 ELSE 4 END AS trip
    FROM runs
),
pairs AS (
    SELECT r.race_id, r.horse_slug, p.won, p.placed, p.track = r.track AS same_track,
        p.trip = r.trip AS same_trip, p.track_category = r.track_category AS same_category
    FROM ranged r
    LEFT JOIN ranged p ON p.horse_slug = r.horse_slug AND p.location = r.location
        AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
)
SELECT race_id, horse_slug,
    count(*) FILTER (same_track) AS races_at_track,
    count(*) FILTER (same_trip) AS races_at_distance,
    count(*) FILTER (same_track AND same_trip) AS track_distance_experience,
    coalesce(round(1e4 * sum(won) FILTER (same_track) / races_at_track) / 1e4, 0) AS track_win_rate,
    coalesce(round(1e4 * sum(won) FILTER (same_trip) / races_at_distance) / 1e4, 0)
        AS distance_win_rate,
    coalesce(round(1e4 * sum(won) FILTER (same_category) / count(*) FILTER (same_category)) / 1e4, 0)
        AS track_category_win_rate,
    coalesce(round(1e4 * sum(placed) FILTER (same_track) / races_at_track) / 1e4, 0)
        AS track_place_rate,
    coalesce(avg(won) FILTER (same_track AND same_trip), 0)
        * (1 + ln(track_distance_experience + 1) / 5) AS track_distance_win_rate_weighted,
    least(1, 0.5 + distance_win_rate) AS distance_suited_score,
    (races_at_track >= 1)::INT + (races_at_track >= 5)::INT + (races_at_track >= 10)::INT
        AS track_experience_level,
    (races_at_distance >= 1)::INT + (races_at_distance >= 5)::INT + (races_at_distance >= 10)::INT
        AS distance_experience_level
FROM pairs
GROUP BY race_id, horse_slug
