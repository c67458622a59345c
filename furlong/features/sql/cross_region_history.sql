WITH debuts AS (
    SELECT DISTINCT ON (horse_slug) horse_slug, location AS first_location
    FROM runs ORDER BY race_date, race_id
)
SELECT race_id, horse_slug, location, first_location,
    EXISTS (
        SELECT 1 FROM runs p
        WHERE p.horse_slug = r.horse_slug AND p.location <> first_location
            AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
    ) AS is_cross_region_horse
FROM runs r JOIN debuts USING (horse_slug)
