WITH overall AS (
    SELECT horse_slug, avg((position = 1)::INT) AS overall_win_rate FROM starts GROUP BY horse_slug
)
SELECT horse_slug, track_condition, count(*) AS starts,
    avg((position = 1)::INT) AS condition_win_rate, overall_win_rate,
    condition_win_rate - overall_win_rate AS condition_advantage
FROM starts JOIN overall USING (horse_slug)
WHERE track_condition IS NOT NULL
GROUP BY horse_slug, track_condition, overall_win_rate
HAVING count(*) >= 3
