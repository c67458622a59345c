SELECT nullif(race_id, '\N') AS race_id, nullif(horse_slug, '\N') AS horse_slug, race_date,
    nullif(horse_name, '\N') AS horse_name, nullif(horse_number, '\N') AS horse_number,
    nullif(race_class, '\N') AS race_class, barrier, position AS final_position, win_odds
FROM runs
