SELECT race_id, horse_slug,
    len(form)::INT AS last_5_races_used,
    round(1e2 * list_sum(form) / len(form)) / 1e2 AS last_5_avg_position,
    round(1e4 * len([p FOR p IN form IF p = 1]) / greatest(len(form), 1)) / 1e4 AS last_5_win_rate,
    round(1e4 * len([p FOR p IN form IF p <= 3]) / greatest(len(form), 1)) / 1e4
        AS last_5_place_rate,
    round(1e4 * placed_weight / full_weight) / 1e4 AS form_momentum,
    list_contains(form, 1) AS has_winning_form,
    if(len(form) = 5, round(list_stddev_pop(form), 2), abs(form[-1] - form[-2]) / 2)
        AS pos_volatility_last5
FROM weighted_records
