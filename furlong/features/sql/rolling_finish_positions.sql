WITH numbered AS (
    SELECT *,
        row_number() OVER (career ORDER BY race_date, race_id, horse_slug) AS number,
        rank() OVER (career ORDER BY race_date, race_id) - 1 AS earlier,
        sum(position) OVER (career ORDER BY race_date, race_id, horse_slug) AS total
    FROM (UNPIVOT runs ON jockey_slug, trainer_slug INTO NAME role VALUE slug)
    WINDOW career AS (PARTITION BY role, slug, location)
),
means AS (
    SELECT r.id, r.role, r.depth,
        round(1e2 * (upto.total - coalesce(skipped.total, 0)) / least(r.earlier, r.depth)) / 1e2
            AS mean
    FROM (SELECT *, unnest([20, 50, 100]) AS depth FROM numbered) r
    LEFT JOIN numbered upto ON upto.role = r.role AND upto.slug = r.slug
        AND upto.location = r.location AND upto.number = r.earlier
    LEFT JOIN numbered skipped ON skipped.role = r.role AND skipped.slug = r.slug
        AND skipped.location = r.location AND skipped.number = r.earlier - r.depth
)
SELECT race_id, horse_slug,
    max(coalesce(mean, 6)) FILTER (role = 'jockey_slug' AND depth = 20) AS jockey_avg_position_20,
    max(coalesce(mean, 6)) FILTER (role = 'jockey_slug' AND depth = 50) AS jockey_avg_position_50,
    max(coalesce(mean, 6)) FILTER (role = 'trainer_slug' AND depth = 50) AS trainer_avg_position_50,
    max(coalesce(mean, 6)) FILTER (role = 'trainer_slug' AND depth = 100)
        AS trainer_avg_position_100
FROM runs LEFT JOIN means USING (id)
GROUP BY race_id, horse_slug
