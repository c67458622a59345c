WITH runners AS (
    SELECT *, round(1e4 * horse_wins / greatest(horse_runs, 1)) / 100 AS win_pct FROM records
)
SELECT r.race_id, r.horse_slug,
    round(1e4 * count(*) FILTER (o.elo < r.elo) / greatest(count(*) - 1, 1)) / 1e4
        AS elo_percentile_in_race,
    round(1e4 * count(*) FILTER (coalesce(o.win_odds, 100) > coalesce(r.win_odds, 100))
        / greatest(count(*) - 1, 1)) / 1e4 AS odds_percentile_in_race,
    1 + count(*) FILTER (coalesce(o.win_odds, 999) < coalesce(r.win_odds, 999)) AS odds_rank_in_race,
    odds_rank_in_race = 1 AS is_favorite,
    if(avg(o.horse_runs) = 0, 1, least(r.horse_runs / avg(o.horse_runs), 5))
        AS experience_vs_field_avg,
    if(avg(o.win_pct) = 0, 1, least(r.win_pct / avg(o.win_pct), 5)) AS win_pct_vs_field_avg
FROM runners r JOIN runners o USING (race_id)
GROUP BY r.race_id, r.horse_slug, r.horse_runs, r.win_pct
