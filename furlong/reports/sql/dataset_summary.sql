SELECT count(*) AS total_records, count(DISTINCT race_id) AS unique_races,
    count(DISTINCT horse_slug) AS unique_horses, count(DISTINCT jockey_slug) AS unique_jockeys,
    count(DISTINCT trainer_slug) AS unique_trainers, count(DISTINCT track) AS unique_tracks,
    min(race_date) AS earliest_race, max(race_date) AS latest_race
FROM runs
