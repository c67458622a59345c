WITH priced AS (
    SELECT *, round(1e4 * horse_wins / greatest(horse_runs, 1))::INT * 0.0001 AS w,
        if(win_odds > 0, win_odds::VARCHAR::DECIMAL(20, 8), NULL) AS price,
        if(win_odds > 0, 1 / win_odds, NULL) AS q
    FROM weighted_records
)
SELECT race_id, horse_slug, q AS odds_implied_probability,
    if(w > 0 AND q IS NOT NULL, w - q, 0) AS odds_value_score,
    w - coalesce(q, 0.1) AS value_indicator,
    coalesce(w * price > 1.2, w > 0) AS market_undervalued,
    (w > 0.2 AND price * 0.15 > 1) IS TRUE AS historical_value_winner,
    (placed_weight > 0.6 * full_weight AND win_odds > 10) IS TRUE AS improving_longshot,
    CASE WHEN win_odds > 15 AND placed_weight > 0.5 * full_weight THEN 0.8
         WHEN win_odds > 10 AND placed_weight > 0.4 * full_weight THEN 0.5
         ELSE 0.2 END::DOUBLE AS longshot_value_profile,
    win_odds > 20 AS is_longshot
FROM priced
