WITH opinions AS (
    SELECT race_id, h.race_date, source, (position = 1)::INT AS won,
        if(source = 'house', h.elo_before, d.elo_before) AS elo,
        elo = max(elo) OVER (PARTITION BY race_id, source) AS is_top
    FROM house_ratings h JOIN horse_elo_ratings d USING (race_id, horse_slug),
        unnest(['delivered', 'house']) sources(source)
    WHERE d.elo_before IS NOT NULL
),
picks AS (
    SELECT race_date, source, avg(won) FILTER (is_top) AS top, avg(won) AS blind
    FROM opinions GROUP BY race_id, race_date, source HAVING count(*) > 1 AND sum(won) > 0
)
SELECT year(race_date)::INT AS year, source, count(*) AS races, avg(top) AS top_rated_win_rate,
    avg(blind) AS blind_win_rate
FROM picks GROUP BY ALL
