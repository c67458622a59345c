WITH counted AS (
    SELECT 'race_training_dataset' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM race_training_dataset
    UNION ALL BY NAME
    SELECT 'race_results' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM race_results
    UNION ALL BY NAME
    SELECT 'races' AS table_name, count(*) AS total_rows, count(COLUMNS(*)) FROM races
    UNION ALL BY NAME
    SELECT 'race_results_sectional_times' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM race_results_sectional_times
)
SELECT table_name, column_name, total_rows, populated,
    round(1e4 * populated / nullif(total_rows, 0)) / 100 AS pct
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, total_rows))
      INTO NAME column_name VALUE populated)
