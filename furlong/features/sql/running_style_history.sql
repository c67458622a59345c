SELECT race_id, horse_slug, early::DOUBLE AS avg_early_position_800m,
    middle::DOUBLE AS avg_mid_position_400m, gain::DOUBLE AS historical_avg_improvement,
    style AS running_style,
    least(greatest(coalesce(1 - early::DOUBLE / nullif(field, 1), 0.5), 0), 1) AS early_speed_score,
    closing AS closing_ability_score, sustained AS sustained_run_score
FROM styled_runs
WHERE p800 IS NOT NULL
