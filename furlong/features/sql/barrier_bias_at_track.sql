SELECT race_id, horse_slug, draw AS barrier_position,
    count(*) OVER same_draw AS prior_group_runs,
    if(prior_group_runs < 20, 0, avg(won) OVER same_draw - avg(won) OVER any_draw)
        AS barrier_advantage_at_track,
    if(prior_group_runs < 20 OR avg(won) OVER any_draw = 0, 1,
       avg(won) OVER same_draw / avg(won) OVER any_draw) AS barrier_effectiveness_score
FROM runs
WHERE barrier IS NOT NULL
WINDOW
    any_draw AS (PARTITION BY track ORDER BY race_date, race_id
                 GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    same_draw AS (PARTITION BY track, draw ORDER BY race_date, race_id
                  GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
