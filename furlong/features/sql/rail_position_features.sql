WITH parsed AS (
    SELECT *, lower(track_info) ^@ 'rail - true' AS is_true,
        nullif(regexp_extract(track_info, '(Out|\+)\s*([0-9]+\.?[0-9]*)', 2), '')::DOUBLE AS stated,
        coalesce(stated, if(is_true, 0, NULL)) AS metres
    FROM runs
)
SELECT race_id, horse_slug, metres AS rail_out_metres,
    CASE WHEN is_true THEN 1 WHEN stated IS NOT NULL THEN 0 END::DOUBLE AS is_rail_true,
    metres * barrier AS rail_out_x_barrier,
    if(rail_out_x_barrier IS NULL, NULL, greatest(barrier - metres / 3, 1)) AS effective_barrier,
    if(rail_out_x_barrier IS NULL OR race_distance IS NULL, NULL,
       race_distance <= 1200 AND barrier <= 6 + round_even(metres / 3, 0))::DOUBLE
        AS barrier_advantage_rail_adjusted
FROM parsed
