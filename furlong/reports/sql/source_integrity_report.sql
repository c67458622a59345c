WITH all_rows(table_name, race_id) AS (
    SELECT 'race_results', race_id FROM race_results
    UNION ALL SELECT 'race_results_sectional_times', race_id FROM race_results_sectional_times
    UNION ALL SELECT 'races_derived_sectional_margins', race_id FROM races_derived_sectional_margins
    UNION ALL SELECT 'horse_elo_ratings', race_id FROM horse_elo_ratings
    UNION ALL SELECT 'race_training_dataset', race_id FROM race_training_dataset
),
checked_results AS (
    SELECT horse_slug IS NULL AS no_horse,
        horse_slug IS NOT NULL AND id > min(id) OVER run AS repeat,
        horse_slug IS NOT NULL AND count(DISTINCT position) OVER run > 1 AS conflicting_positions,
        position IS NOT NULL AND min(position) OVER (PARTITION BY race_id) > 1 AS no_winner
    FROM race_results
    WINDOW run AS (PARTITION BY race_id, horse_slug)
),
verdicts AS (
    SELECT table_name, 'unknown_race' AS fault, race_id NOT IN (SELECT race_id FROM races) AS found
    FROM all_rows
    UNION ALL
    SELECT 'race_results', fault, found
    FROM (UNPIVOT checked_results ON COLUMNS(*) INTO NAME fault VALUE found)
),
checks(table_name, fault) AS (
    SELECT unnest(['race_results', 'race_results_sectional_times', 'races_derived_sectional_margins',
                   'horse_elo_ratings', 'race_training_dataset']), 'unknown_race'
    UNION ALL
    SELECT 'race_results', unnest(['no_horse', 'repeat', 'conflicting_positions', 'no_winner'])
)
SELECT table_name, fault, count(*) FILTER (found) AS faulty_rows,
    round(1e4 * faulty_rows / nullif(count(found), 0)) / 100 AS pct
FROM checks LEFT JOIN verdicts USING (table_name, fault)
GROUP BY table_name, fault
