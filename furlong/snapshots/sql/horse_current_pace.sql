WITH kept AS (
    SELECT horse_slug, position_800m AS early, position_400m AS late, early - position AS gain
    FROM recent_runs WHERE horse_back <= 10 AND position_800m IS NOT NULL
)
SELECT horse_slug,
    round(1e2 * sum(early) / count(early)) / 1e2 AS avg_early_position_800m,
    round(1e2 * sum(late) / count(late)) / 1e2 AS avg_pos_400m,
    round(1e2 * sum(gain) / count(gain)) / 1e2 AS avg_late_surge,
    round(stddev_samp(early), 3) AS pos_volatility_800,
    round(stddev_samp(gain), 3) AS finishing_kick_consistency,
    round(1e4 * count(*) FILTER (late <= 3) / nullif(count(early), 0)) / 1e4 AS early_speed_pct,
    round(1e4 * count(*) FILTER (gain >= 3) / nullif(count(early), 0)) / 1e4 AS strong_finish_pct,
    CASE WHEN avg(early) <= 2 THEN 'leader' WHEN avg(early) <= 4 THEN 'on_pace'
         WHEN avg(early) <= 7 THEN 'midfield' WHEN avg(early) > 7 THEN 'closer'
         END AS running_style,
    least(greatest(coalesce(1 - avg(early) / 10, 0.5), 0), 1) AS early_speed_score,
    least(greatest(coalesce(0.5 + avg(gain) / 10, 0.5), 0), 1) AS closing_ability_score
FROM (SELECT DISTINCT horse_slug FROM runs) LEFT JOIN kept USING (horse_slug)
GROUP BY horse_slug
