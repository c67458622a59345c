SELECT race_id, horse_slug, if(o.id IS NULL, 'inserted', 'updated') AS action, n.race_date,
    n.jockey_slug, n.barrier, n.position AS final_position,
    replace(n.horse_name, 'E+', 'E') AS horse_name,
    o.position_800m, o.id AS kept_id, o.created_at AS kept_created_at
FROM runs n LEFT JOIN race_training_dataset o USING (race_id, horse_slug)
UNION ALL
SELECT race_id, horse_slug, 'deleted', race_date, jockey_slug, barrier, final_position, horse_name,
    position_800m, id, created_at
FROM race_training_dataset ANTI JOIN runs USING (race_id, horse_slug)
