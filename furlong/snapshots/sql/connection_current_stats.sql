WITH pairs AS (
    SELECT *, 'jockey_horse' AS pair_type, horse_slug AS partner_slug FROM runs
    UNION ALL
    SELECT *, 'jockey_trainer', trainer_slug FROM runs
)
SELECT pair_type, jockey_slug, partner_slug, count(*) AS connection_races,
    sum(won)::BIGINT AS connection_wins, sum(placed)::BIGINT AS connection_places,
    round(1e4 * sum(won) / count(*)) / 1e4 AS connection_win_rate,
    round(1e4 * sum(placed) / count(*)) / 1e4 AS connection_place_rate,
    max(race_date) AS last_ride_together,
    if(pair_type = 'jockey_horse', count(*) >= 3 AND sum(won) > 0.2 * count(*),
                                   count(*) >= 5 AND sum(won) > 0.15 * count(*)) AS strong_connection
FROM pairs
WHERE jockey_slug IS NOT NULL AND partner_slug IS NOT NULL
GROUP BY pair_type, jockey_slug, partner_slug
