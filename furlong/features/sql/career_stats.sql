SELECT race_id, horse_slug,
    horse_runs AS total_races, horse_wins::BIGINT AS wins, horse_places::BIGINT AS places,
    round(1e4 * horse_wins / greatest(horse_runs, 1)) / 100 AS win_percentage,
    round(1e4 * horse_places / greatest(horse_runs, 1)) / 100 AS place_percentage,
    horse_runs = 0 AS is_first_timer,
    horse_runs < 3 AS low_sample_flag,
    horse_runs >= 10 AS experienced_horse_flag,
    horse_runs > 0 AND horse_places = 0 AS never_placed_flag,
    CASE WHEN horse_runs >= 30 THEN 4 WHEN horse_runs >= 15 THEN 3 WHEN horse_runs >= 5 THEN 2
         WHEN horse_runs >= 1 THEN 1 ELSE 0 END AS race_experience_level,
    least(1, ln(horse_runs + 1) / ln(21)) AS feature_maturity_score,
    win_percentage / 10 - 1 AS career_roi_estimate,
    place_percentage / 100 AS consistency_score
FROM records
