WITH totals AS (
    SELECT count(o.id) AS old_rows, count(n.id) AS new_rows,
        count(*) - old_rows AS added_keys, count(*) - new_rows AS removed_keys
    FROM race_training_dataset o FULL JOIN runs n USING (race_id, horse_slug)
),
changes AS (
    SELECT
        count(*) FILTER (o.horse_name IS DISTINCT FROM replace(n.horse_name, 'E+', 'E'))
            AS horse_name,
        count(*) FILTER (o.race_date IS DISTINCT FROM n.race_date) AS race_date,
        count(*) FILTER (o.jockey_slug IS DISTINCT FROM n.jockey_slug) AS jockey_slug,
        count(*) FILTER (o.barrier IS DISTINCT FROM n.barrier) AS barrier,
        count(*) FILTER (o.weight::DOUBLE IS DISTINCT FROM n.original_weight) AS weight,
        count(*) FILTER (o.final_position IS DISTINCT FROM n.position) AS final_position,
        count(*) FILTER (o.win_odds::DOUBLE IS DISTINCT FROM n.win_odds) AS win_odds
    FROM race_training_dataset o JOIN runs n USING (race_id, horse_slug)
),
listed AS (
    SELECT column_name, 'both' AS presence, changed_rows
    FROM (UNPIVOT changes ON COLUMNS(*) INTO NAME column_name VALUE changed_rows)
    UNION ALL
    SELECT 'trainer_slug', 'new_only', NULL
    UNION ALL
    SELECT unnest(['id', 'horse_number', 'margin', 'prize_money', 'position_800m', 'position_400m',
                   'created_at', 'updated_at']), 'old_only', NULL
)
SELECT *, (SELECT old_rows FROM totals) AS old_rows, (SELECT new_rows FROM totals) AS new_rows,
    (SELECT added_keys FROM totals) AS added_keys, (SELECT removed_keys FROM totals) AS removed_keys
FROM listed
