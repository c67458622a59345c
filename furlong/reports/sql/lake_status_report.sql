WITH stored(table_name, row_count) AS (
    SELECT 'race_training_dataset', count(*) FROM race_training_dataset
    UNION ALL SELECT 'races', count(*) FROM races
    UNION ALL SELECT 'race_meetings', count(*) FROM race_meetings
    UNION ALL SELECT 'race_results', count(*) FROM race_results
    UNION ALL SELECT 'race_results_sectional_times', count(*) FROM race_results_sectional_times
    UNION ALL SELECT 'races_derived_sectional_margins', count(*) FROM races_derived_sectional_margins
    UNION ALL SELECT 'horse_elo_ratings', count(*) FROM horse_elo_ratings
    UNION ALL SELECT 'horses', count(*) FROM horses
    UNION ALL SELECT 'tracks', count(*) FROM tracks
),
sized AS (
    SELECT table_name, row_count, count(*)::INT AS column_count
    FROM stored JOIN information_schema.columns USING (table_name) GROUP BY ALL
)
SELECT * FROM sized
UNION ALL
SELECT 'total', sum(row_count)::BIGINT, sum(column_count)::INT FROM sized
