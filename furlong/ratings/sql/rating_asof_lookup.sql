SELECT DISTINCT ON (e.id) e.id, coalesce(known.elo_after, 1200)::DECIMAL(10, 2) AS current_elo,
    known.race_id AS rated_race_id, (r.race_date - known.race_date)::INT AS rating_age_days
FROM race_results e
JOIN races r USING (race_id)
LEFT JOIN horse_elo_ratings known ON known.horse_slug = e.horse_slug
    AND known.race_date < r.race_date AND known.elo_after IS NOT NULL
WHERE e.horse_slug IS NOT NULL
ORDER BY known.race_date DESC, known.race_id DESC
