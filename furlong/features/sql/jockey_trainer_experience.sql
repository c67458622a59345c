WITH booked AS (
    SELECT id,
        if(jockey_slug IS NULL, NULL,
           rank() OVER (PARTITION BY jockey_slug ORDER BY race_date, race_id) - 1) AS rides,
        if(trainer_slug IS NULL, NULL,
           rank() OVER (PARTITION BY trainer_slug ORDER BY race_date, race_id) - 1) AS runners
    FROM race_results JOIN races USING (race_id)
)
SELECT race_id, horse_slug,
    if(jockey_slug IS NULL, NULL,
       coalesce(round(1e4 * sum(won) OVER jockey / count(*) OVER jockey) / 1e4, 0))
        AS jockey_track_win_rate,
    if(trainer_slug IS NULL, NULL,
       coalesce(round(1e4 * sum(won) OVER trainer / count(*) OVER trainer) / 1e4, 0))
        AS trainer_track_win_rate,
    rides AS jockey_total_rides, runners AS trainer_total_runners,
    (rides >= 10) IS NOT TRUE AS new_jockey_flag,
    (runners >= 10) IS NOT TRUE AS new_trainer_flag
FROM runs JOIN booked USING (id)
WINDOW
    jockey AS (PARTITION BY jockey_slug, track ORDER BY race_date, race_id
               GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    trainer AS (PARTITION BY trainer_slug, track ORDER BY race_date, race_id
                GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
