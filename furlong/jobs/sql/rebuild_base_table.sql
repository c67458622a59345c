SELECT race_id, horse_slug, race_date, position AS final_position, track AS track_name, location,
    track_category, track_direction, track_type, replace(horse_name, 'E+', 'E') AS horse_name,
    horse_slug || '-' || location AS horse_location_slug,
    jockey_slug || '-' || location AS jockey_location_slug,
    trainer_slug || '-' || location AS trainer_location_slug,
    coalesce(prize_money, 0) AS prize_money, field AS total_runners, draw AS barrier_position
FROM runs
