WITH marks AS (
    SELECT race_distance, count(*) AS times, count(DISTINCT finish_time) AS different,
        avg(finish_time) AS mean, stddev_samp(finish_time) AS deviation
    FROM clocked_runs WHERE placed = 1 GROUP BY race_distance
)
SELECT race_id, horse_slug, finish_time AS raw_time_seconds, coalesce(times, 0) AS benchmark_runs,
    if(times > 10 AND different > 1, 100 - 10 * (finish_time - mean) / deviation, NULL)
        AS speed_figure
FROM clocked_runs LEFT JOIN marks USING (race_distance)
