WITH live AS (
    SELECT race_id, horse_slug, race_date FROM runs WHERE (SELECT count(*) FROM runs) >= 100000
    UNION ALL
    SELECT race_id, horse_slug, race_date FROM race_training_dataset
    WHERE (SELECT count(*) FROM runs) < 100000
)
SELECT if((SELECT count(*) FROM runs) >= 100000, 'swapped', 'failed') AS status,
    (SELECT count(*) FROM runs) AS shadow_rows,
    (SELECT count(*) FROM race_training_dataset) AS live_rows_before,
    count(*) AS live_rows_after,
    if((SELECT count(*) FROM runs) >= 100000, (SELECT count(*) FROM race_training_dataset), NULL)
        AS old_rows,
    count(DISTINCT race_id) AS live_races, count(DISTINCT horse_slug) AS live_horses,
    max(race_date) AS live_latest
FROM live
