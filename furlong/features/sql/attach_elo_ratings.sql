WITH counted AS (
    SELECT race_id, horse_slug, elo_before,
        rank() OVER (PARTITION BY horse_slug ORDER BY race_date, race_id) - 1 AS earlier
    FROM horse_elo_ratings
)
SELECT race_id, horse_slug, coalesce(elo_before, 1200)::DECIMAL(10, 2) AS horse_elo,
    elo_before IS NULL AS is_elo_default, coalesce(earlier, 0) AS elo_races_count
FROM runs LEFT JOIN counted USING (race_id, horse_slug)
