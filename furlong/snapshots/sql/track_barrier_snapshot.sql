WITH draws AS (
    SELECT track AS track_name, draw AS barrier_position, count(*) AS starts,
        sum(won)::BIGINT AS wins, round(1e4 * sum(won) / count(*)) / 1e4 AS win_rate
    FROM runs WHERE barrier IS NOT NULL GROUP BY track, draw
)
SELECT *, avg(win_rate) OVER (PARTITION BY track_name) AS track_avg_rate,
    win_rate - track_avg_rate AS barrier_advantage,
    if(track_avg_rate = 0, 1, win_rate / track_avg_rate) AS barrier_effectiveness
FROM draws
