WITH notes AS (
    SELECT lower(track_info) ^@ 'rail' AS is_rail, lower(track_info) ^@ 'rail - true' AS is_true,
        regexp_matches(track_info, '(Out|\+)\s*[0-9]') AS is_out
    FROM races
)
SELECT count(*) AS total, count(*) FILTER (is_true) AS true_count,
    count(*) FILTER (is_out) AS out_count, count(*) FILTER (NOT is_rail) AS non_rail,
    count(*) FILTER (is_rail AND NOT is_true AND NOT is_out) AS rail_unparsed,
    round(1e3 * true_count / nullif(total, 0)) / 10 AS true_pct,
    round(1e3 * out_count / nullif(total, 0)) / 10 AS out_pct,
    round(1e3 * (true_count + out_count) / nullif(total, 0)) / 10 AS parseable_pct
FROM notes
