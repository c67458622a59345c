WITH shares AS (
    SELECT *, horse_wins / greatest(horse_runs, 1) AS w, jockey_wins / greatest(jockey_runs, 1) AS j,
        trainer_wins / greatest(trainer_runs, 1) AS t, placed_weight / full_weight AS m
    FROM weighted_records
),
compared AS (
    SELECT r.race_id, r.horse_slug, r.j, r.t, r.m,
        if(avg(rival.w) = 0, 1, least(r.w / avg(rival.w), 5)) AS v,
        count(*) FILTER (rival.elo < r.elo) / greatest(count(*) - 1, 1) AS e,
        count(*) FILTER (coalesce(rival.win_odds, 100) > coalesce(r.win_odds, 100))
            / greatest(count(*) - 1, 1) AS o
    FROM shares r JOIN shares rival USING (race_id)
    GROUP BY r.race_id, r.horse_slug, r.w, r.j, r.t, r.m
)
SELECT race_id, horse_slug,
    0.3 * e + 0.05 * v + 0.6 * j + 0.45 * t + 0.1 * m AS competitive_level_score,
    0.4 * m + 0.3 * e + 0.06 * v AS peak_performance_indicator,
    e - o AS elo_vs_odds_gap, m - o AS form_vs_odds_gap
FROM compared
