WITH contents AS (
    SELECT 'original' AS content, count(*) AS records, count(DISTINCT race_id) AS races,
        max(race_date) AS latest
    FROM race_training_dataset
    UNION ALL
    SELECT 'rebuild', count(*), count(DISTINCT race_id), max(race_date) FROM runs
),
states(has_runs, step, version, content) AS (
    VALUES (true, 1, 'live', 'rebuild'), (true, 1, 'old', 'original'),
        (true, 2, 'live', 'original'), (true, 2, 'failed', 'rebuild'),
        (true, 3, 'live', 'rebuild'), (true, 3, 'old', 'original'), (true, 3, 'failed', 'rebuild'),
        (true, 4, 'live', 'rebuild'), (true, 4, 'failed', 'rebuild'),
        (false, 1, 'live', 'original'), (false, 2, 'live', 'original'),
        (false, 3, 'live', 'original'), (false, 4, 'live', 'original')
)
SELECT step, version, records, races, latest
FROM states JOIN contents USING (content)
WHERE has_runs = EXISTS (SELECT 1 FROM runs)
