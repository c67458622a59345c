SELECT race_id, horse_slug, trainer_slug, win_odds > 20 AS is_longshot, position AS final_position,
    if(regexp_full_match(horse_number, '[0-9]{1,9}'), horse_number, NULL)::INT AS horse_number,
    if(abs(original_weight) <= 999.9, original_weight, NULL)::VARCHAR::DECIMAL(4, 1) AS weight,
    if(abs(margin) <= 99.99, margin, NULL)::VARCHAR::DECIMAL(4, 2) AS margin,
    if(abs(win_odds) <= 999.99, win_odds, NULL)::VARCHAR::DECIMAL(5, 2) AS win_odds,
    if(abs(prize_money) > 9999999999.99, NULL, coalesce(prize_money, 0))::VARCHAR::DECIMAL(12, 2)
        AS prize_money
FROM runs
