SELECT e.id, if(t.race_id IS NULL, 'waiting', 'matched') AS status, t.finish_time,
    trunc((epoch_us(t.scraped_at) - epoch_us(e.scraped_at)) / 1e6)::BIGINT AS lag_seconds,
    e.position = t.finish_position AS positions_agree
FROM race_results e
LEFT JOIN timings t ON t.race_id = e.race_id AND t.horse_number::VARCHAR = e.horse_number
WHERE e.position IS NOT NULL
