SELECT race_id, horse_slug,
    coalesce(avg(won - (elo::DOUBLE - 1100) / 6000) OVER (
        PARTITION BY horse_slug, location ORDER BY race_date, race_id
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS horse_model_win_bias,
    if(horse_runs = 0, 0, horse_places / horse_runs - 0.3) AS horse_model_top3_bias,
    if(jockey_runs = 0, 0, jockey_wins / jockey_runs - 0.1) AS jockey_model_win_bias,
    if(jockey_runs = 0, 0, jockey_places / jockey_runs - 0.3) AS jockey_model_top3_bias,
    if(trainer_runs = 0, 0, trainer_wins / trainer_runs - 0.1) AS trainer_model_win_bias,
    if(trainer_runs = 0, 0, trainer_places / trainer_runs - 0.3) AS trainer_model_top3_bias
FROM records
