WITH builds AS (
    SELECT * FROM (SELECT *, unnest(['first', 'full']) AS build FROM race_results)
    JOIN card USING (race_id)
    WHERE horse_slug IS NOT NULL AND position < 50
        AND (build = 'full' OR scraped_at < TIMESTAMPTZ '2025-07-01 00:00:00+00')
    QUALIFY row_number() OVER (PARTITION BY build, race_id, horse_slug ORDER BY id) = 1
),
featured AS (
    SELECT build, race_id, horse_slug, {
        'total_runners': count(*) OVER (PARTITION BY build, race_id),
        'total_races': count(*) OVER horse,
        'wins': count(if(position = 1, 1, NULL)) OVER horse,
        'trainer_prior_runs': if(trainer_slug IS NULL, NULL, count(*) OVER trainer)
    } AS features
    FROM builds
    WINDOW
        horse AS (PARTITION BY build, horse_slug, location ORDER BY race_date, race_id
                  GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        trainer AS (PARTITION BY build, trainer_slug, location ORDER BY race_date, race_id
                    GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT race_id, horse_slug, unnest(n.features),
    CASE WHEN o.build IS NULL THEN 'inserted'
         WHEN o.features IS DISTINCT FROM n.features THEN 'corrected'
         ELSE 'unchanged' END AS change
FROM (SELECT * FROM featured WHERE build = 'full') n
LEFT JOIN (SELECT * FROM featured WHERE build = 'first') o USING (race_id, horse_slug)
