SELECT id, left(race_id, 50) AS race_id, left(horse_name, 50) AS horse_name,
    left(jockey, 50) AS jockey, left(trainer, 50) AS trainer,
    left(finish_status, 50) AS finish_status, position, win_odds, count(*) OVER () AS total_rows
FROM race_results
ORDER BY id
LIMIT 100
