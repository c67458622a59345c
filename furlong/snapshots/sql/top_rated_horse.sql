SELECT horse_slug, coalesce(elo_after, 1500)::DECIMAL(10, 2) AS current_elo, count(*) AS total_races,
    round(1e4 * sum(won) / count(*)) / 100 AS win_percentage,
    avg(won) FILTER (horse_back <= 5) AS last_5_win_rate
FROM recent_runs LEFT JOIN latest_ratings USING (horse_slug)
GROUP BY horse_slug, elo_after
HAVING count(*) > 20
ORDER BY current_elo DESC, horse_slug
LIMIT 1
