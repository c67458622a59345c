WITH gaps AS (
    SELECT r.race_id, r.horse_slug, min(r.race_date - p.race_date)::INT AS gap,
        count(*) FILTER (r.race_date - p.race_date BETWEEN 1 AND 60) AS in_60,
        count(*) FILTER (r.race_date - p.race_date BETWEEN 1 AND 90) AS in_90
    FROM runs r
    LEFT JOIN runs p ON p.horse_slug = r.horse_slug AND p.location = r.location
        AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
    GROUP BY ALL
)
SELECT race_id, horse_slug, gap AS days_since_last_race,
    CASE WHEN gap IS NULL THEN 0.5 WHEN gap <= 14 THEN 1.0 WHEN gap <= 28 THEN 0.9
         WHEN gap <= 42 THEN 0.8 WHEN gap <= 60 THEN 0.6 WHEN gap <= 90 THEN 0.4
         ELSE 0.2 END::DOUBLE AS form_recency_score,
    (gap <= 30) IS TRUE AS has_recent_form,
    (gap > 180) IS TRUE AS extreme_staleness_flag,
    in_60 AS runs_last_60_days, in_90 AS runs_last_90_days,
    if(in_90 >= 2, round(900 / in_90) / 10, NULL) AS avg_days_between_runs
FROM gaps
