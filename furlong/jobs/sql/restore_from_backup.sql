WITH pushed AS (
    SELECT race_id, horse_slug, (jockey_slug, barrier, position) AS held FROM runs
    UNION ALL
    SELECT race_id, horse_slug, (jockey_slug, barrier, final_position) FROM race_training_dataset
    WHERE NOT EXISTS (FROM runs)
)
SELECT race_id, horse_slug,
    CASE WHEN id IS NULL THEN 'removed'
         WHEN pushed.race_id IS NULL THEN 'recovered'
         WHEN held IS DISTINCT FROM (jockey_slug, barrier, final_position) THEN 'reverted'
         ELSE 'same' END AS change,
    id, horse_name, horse_number, race_date, jockey_slug, barrier, weight, final_position, margin,
    win_odds, prize_money, position_800m, position_400m, created_at, updated_at
FROM race_training_dataset FULL JOIN pushed USING (race_id, horse_slug)
