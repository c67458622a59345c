WITH repaired AS (
    SELECT 'races' AS table_name, race_id AS row_key, 'location' AS column_name,
        r.location AS old_value, coalesce(t.location, 'AU') AS new_value
    FROM races r LEFT JOIN tracks t USING (track_name)
    WHERE track_name IS NOT NULL
    UNION
    SELECT 'race_results', id::VARCHAR, 'horse_number', horse_number,
        regexp_replace(horse_number, '[eE]\+?[0-9]*$', '')
    FROM race_results
    UNION
    SELECT 'race_results_sectional_times', race_id || '/' || horse_number, 'horse_name', horse_name,
        replace(horse_name, '&#39;', '''')
    FROM race_results_sectional_times
)
SELECT * FROM repaired WHERE old_value IS DISTINCT FROM new_value
