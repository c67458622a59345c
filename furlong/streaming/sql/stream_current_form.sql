WITH by_role AS (
    SELECT *, unnest(['horse', 'jockey', 'trainer']) AS role,
        unnest([horse_slug, jockey_slug, trainer_slug]) AS slug,
        unnest([horse_back <= 5, jockey_back <= 20, trainer_back <= 50]) AS is_recent
    FROM recent_runs
)
SELECT role, slug, count(*) AS runs, sum(won)::BIGINT AS wins, sum(placed)::BIGINT AS places,
    max(race_date) AS last_race_date,
    round(1e2 * sum(position) FILTER (is_recent) / count(*) FILTER (is_recent)) / 1e2
        AS recent_avg_position
FROM by_role
WHERE slug IS NOT NULL
GROUP BY role, slug
