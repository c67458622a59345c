SELECT id, race_id, horse_slug,
    CASE WHEN race_date IS NULL THEN 'unknown_race' WHEN horse_slug IS NULL THEN 'no_horse'
         WHEN position IS NULL THEN 'no_position' WHEN position >= 50 THEN 'not_finished'
         WHEN id IN (SELECT id FROM runs) THEN 'loaded' ELSE 'repeat' END AS outcome,
    (make_timestamp(epoch_us(scraped_at))::DATE - race_date)::INT AS days_late
FROM race_results LEFT JOIN races USING (race_id)
