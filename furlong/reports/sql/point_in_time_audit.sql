WITH builds AS (
    SELECT * FROM (SELECT *, unnest(['cut', 'full']) AS build FROM runs)
    WHERE build = 'full' OR race_date < DATE '2024-01-01'
),
by_role AS (
    SELECT *, unnest(['horse_wins', 'jockey_wins', 'trainer_wins']) AS feature,
        unnest([horse_slug, jockey_slug, trainer_slug]) AS slug
    FROM builds
),
built AS (
    SELECT id, race_date, feature,
        count(if(won = 1, slug, NULL)) OVER (career ORDER BY race_date, race_id
            GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
        count(if(won = 1, slug, NULL)) OVER career AS whole
    FROM by_role
    WINDOW career AS (PARTITION BY build, feature, slug, location)
    UNION ALL
    SELECT id, race_date, 'cross_region',
        (count(DISTINCT location) OVER (PARTITION BY build, horse_slug ORDER BY race_date, race_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 1)::INT,
        (count(DISTINCT location) OVER (PARTITION BY build, horse_slug) > 1)::INT
    FROM builds
),
compared AS (
    SELECT feature, unnest(['prior', 'whole_history']) AS variant,
        unnest([min(earlier) <> max(earlier), min(whole) <> max(whole)]) AS differs
    FROM built WHERE race_date < DATE '2024-01-01' GROUP BY id, feature
),
audited AS (
    SELECT feature, unnest(['prior', 'whole_history']) AS variant
    FROM unnest(['horse_wins', 'jockey_wins', 'trainer_wins', 'cross_region']) features(feature)
)
SELECT feature, variant, count(differs) AS rows_compared, count(*) FILTER (differs) AS rows_changed,
    rows_changed > 0 AS leaks
FROM audited LEFT JOIN compared USING (feature, variant)
GROUP BY feature, variant
