SELECT race_id, horse_slug, p800 AS position_800m, p400 AS position_400m,
    p800 - p400 AS pos_improvement_800_400,
    p800 - position AS pos_improvement_800_finish,
    p400 - position AS pos_improvement_400_finish,
    p800 IS NOT NULL AS has_800m, p400 IS NOT NULL AS has_400m
FROM called_runs
