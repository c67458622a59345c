WITH pairs AS (
    SELECT r.race_id, r.horse_slug, p.won, p.location = r.location AS here,
        p.track = r.track AS same_track,
        p.track_name IS NOT DISTINCT FROM r.track_name AS same_name,
        floor(p.race_distance / 200) IS NOT DISTINCT FROM floor(r.race_distance / 200) AS same_trip
    FROM runs r
    LEFT JOIN runs p ON p.horse_slug = r.horse_slug
        AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
)
SELECT race_id, horse_slug,
    count(*) FILTER (won = 1 AND same_name) > 0 AS has_won_at_track,
    count(*) FILTER (won = 1 AND same_trip) > 0 AS has_won_at_distance,
    count(*) FILTER (won = 1 AND same_name AND same_trip) > 0 AS has_won_at_track_distance,
    if(has_won_at_track_distance, 0.9, if(has_won_at_track OR has_won_at_distance, 0.6, 0.3))::DOUBLE
        AS track_distance_preference,
    (count(*) FILTER (here) >= 5
        AND sum(won) FILTER (here AND same_track) * count(*) FILTER (here)
            > 1.5 * sum(won) FILTER (here) * count(*) FILTER (here AND same_track)) IS TRUE
        AS is_track_specialist
FROM pairs
GROUP BY race_id, horse_slug
