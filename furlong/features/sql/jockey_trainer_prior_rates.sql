SELECT race_id, horse_slug,
    if(jockey_slug IS NULL, NULL, jockey_runs) AS jockey_prior_runs,
    if(jockey_prior_runs = 0, 0, round(1e4 * jockey_wins / jockey_prior_runs) / 1e4)
        AS jockey_win_rate,
    if(jockey_prior_runs = 0, 0, round(1e4 * jockey_places / jockey_prior_runs) / 1e4)
        AS jockey_place_rate,
    if(trainer_slug IS NULL, NULL, trainer_runs) AS trainer_prior_runs,
    if(trainer_prior_runs = 0, 0, round(1e4 * trainer_wins / trainer_prior_runs) / 1e4)
        AS trainer_win_rate,
    if(trainer_prior_runs = 0, 0, round(1e4 * trainer_places / trainer_prior_runs) / 1e4)
        AS trainer_place_rate
FROM records
