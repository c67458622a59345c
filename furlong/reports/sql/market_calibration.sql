SELECT list_max([band FOR band IN [1, 2, 3, 5, 10, 20, 50, 100] IF band <= win_odds])::DOUBLE
        AS odds_from,
    count(*) AS starts, count(*) FILTER (position = 1) AS wins, wins / count(*) AS win_rate,
    avg(1 / win_odds) AS implied_win_rate,
    avg(if(position = 1, win_odds / winners, 0)) AS return_per_unit
FROM (SELECT *, count(*) FILTER (position = 1) OVER (PARTITION BY race_id) AS winners FROM starts)
WHERE win_odds > 1
GROUP BY odds_from
