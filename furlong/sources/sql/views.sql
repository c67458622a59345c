WITH
card AS (
    SELECT r.* EXCLUDE (location),
        coalesce(t.standard_name, r.track_name, 'Unknown') AS track,
        coalesce(t.location, 'AU') AS location,
        coalesce(t.track_category, 'Country') AS track_category,
        coalesce(t.track_direction, 'anticlockwise') AS track_direction,
        coalesce(t.track_type, if(r.track_name ILIKE '%synthetic%', 'Synthetic', 'Turf'))
            AS track_type,
        coalesce(t.is_metro, false) AS is_metro
    FROM races r LEFT JOIN tracks t USING (track_name)
),
starts AS (
    SELECT * FROM race_results JOIN card USING (race_id)
    WHERE horse_slug IS NOT NULL AND position IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id, horse_slug ORDER BY id) = 1
),
finishers AS (
    SELECT * FROM race_results JOIN card USING (race_id)
    WHERE horse_slug IS NOT NULL AND position < 50
    QUALIFY row_number() OVER (PARTITION BY race_id, horse_slug ORDER BY id) = 1
),
runs AS (
    SELECT *, (position = 1)::INT AS won, (position <= 3)::INT AS placed,
        CASE WHEN barrier * 100 <= 33 * field THEN 'inner'
             WHEN barrier * 100 <= 66 * field THEN 'middle'
             WHEN barrier IS NOT NULL THEN 'outer' END AS draw
    FROM (SELECT *, count(*) OVER (PARTITION BY race_id) AS field FROM finishers)
),
-- Each run with its rating and what horse, jockey and trainer had done in this country before.
records AS (
    SELECT runs.*, coalesce(elo_before, 1200) AS elo,
        count(*) OVER horse AS horse_runs,
        coalesce(sum(won) OVER horse, 0) AS horse_wins,
        coalesce(sum(placed) OVER horse, 0) AS horse_places,
        coalesce(list(position) OVER last_five, []) AS form,
        count(jockey_slug) OVER jockey AS jockey_runs,
        count(if(won = 1, jockey_slug, NULL)) OVER jockey AS jockey_wins,
        count(if(placed = 1, jockey_slug, NULL)) OVER jockey AS jockey_places,
        count(trainer_slug) OVER trainer AS trainer_runs,
        count(if(won = 1, trainer_slug, NULL)) OVER trainer AS trainer_wins,
        count(if(placed = 1, trainer_slug, NULL)) OVER trainer AS trainer_places
    FROM runs
    LEFT JOIN (SELECT race_id, horse_slug, elo_before FROM horse_elo_ratings)
        USING (race_id, horse_slug)
    WINDOW
        horse AS (PARTITION BY horse_slug, location ORDER BY race_date, race_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        last_five AS (PARTITION BY horse_slug, location ORDER BY race_date, race_id
                      ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        jockey AS (PARTITION BY jockey_slug, location ORDER BY race_date, race_id
                   GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        trainer AS (PARTITION BY trainer_slug, location ORDER BY race_date, race_id
                    GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
-- The same with the recency weight of the placed runs among the last five, and of all five.
weighted_records AS (
    SELECT *,
        coalesce(list_sum([if(p <= 3, i, 0) FOR p, i IN form]), 0) AS placed_weight,
        greatest(len(form) * (len(form) + 1) // 2, 1) AS full_weight
    FROM records
),
timings AS (
    SELECT DISTINCT * EXCLUDE (race_distance),
        [position_200m, position_400m, position_600m, position_800m, position_1000m,
         position_1200m, position_1400m, position_1600m, position_1800m, position_2000m,
         position_2200m, position_2400m, position_2600m, position_2800m] AS checkpoints
    FROM race_results_sectional_times
),
-- Each run with its place at 800 and 400 m to go, a measured checkpoint being preferred.
called_runs AS (
    SELECT r.*,
        round((r.race_distance - 800) / 200)::INT AS at_800,
        round((r.race_distance - 400) / 200)::INT AS at_400,
        coalesce(if(at_800 BETWEEN 1 AND 12, checkpoints[at_800], NULL), r.position_800m) AS p800,
        coalesce(if(at_400 BETWEEN 1 AND 12, checkpoints[at_400], NULL), r.position_400m) AS p400
    FROM runs r
    LEFT JOIN timings t ON t.race_id = r.race_id AND t.horse_number::VARCHAR = r.horse_number
),
-- Each run with the usual places of the horse's earlier called runs and the style they imply.
styled_runs AS (
    SELECT *,
        CASE WHEN early IS NULL OR field = 1 THEN 'unknown'
             WHEN early <= 0.2 * field THEN 'leader' WHEN early <= 0.35 * field THEN 'on_pace'
             WHEN early <= 0.55 * field THEN 'midfield' WHEN early <= 0.75 * field THEN 'off_pace'
             ELSE 'closer' END AS style,
        least(greatest(coalesce(0.5 + gain::DOUBLE / 10, 0.5), 0), 1) AS closing,
        least(greatest(coalesce(0.5 + (early - middle)::DOUBLE / 10, 0.5), 0), 1) AS sustained
    FROM called_runs LEFT JOIN (
        SELECT r.id, round(1e2 * sum(p.p800) / count(p.p800))::INT * 0.01 AS early,
            round(1e2 * sum(p.p400) / count(p.p400))::INT * 0.01 AS middle,
            round(1e2 * sum(p.p800 - p.position) / count(p.p800))::INT * 0.01 AS gain
        FROM called_runs r
        JOIN called_runs p ON p.horse_slug = r.horse_slug AND p.location = r.location
            AND p.p800 IS NOT NULL AND (p.race_date, p.race_id) < (r.race_date, r.race_id)
        GROUP BY r.id
    ) USING (id)
),
clocked_runs AS (
    SELECT * FROM runs JOIN (
        SELECT DISTINCT ON (race_id, horse_name) race_id, horse_name, finish_time
        FROM timings WHERE finish_time IS NOT NULL ORDER BY horse_number
    ) USING (race_id, horse_name)
    WHERE finish_time > 0
),
figured_runs AS (
    SELECT *,
        if(count(mark) OVER earlier >= 10 AND min(mark) OVER earlier < max(mark) OVER earlier,
           100 - 10 * (finish_time - avg(mark) OVER earlier) / stddev_samp(mark) OVER earlier,
           NULL) AS figure
    FROM (SELECT *, if(placed = 1, finish_time, NULL) AS mark FROM clocked_runs)
    WINDOW earlier AS (PARTITION BY race_distance ORDER BY race_date, race_id
                       GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
parsed_classes AS (
    SELECT *, lower(race_class) AS class,
        list_max(regexp_extract_all(class, '(?:bm|benchmark)\s*([5-9])\d', 1))::INT AS tens,
        list_min(regexp_extract_all(class, '(?:class\s*|c)([1-6])', 1))::INT AS grade,
        list_min(regexp_extract_all(class, '(?:group |g)([1-3])', 1))::INT AS pattern_group
    FROM runs
),
graded_runs AS (
    SELECT *, CASE
        WHEN pattern_group IS NOT NULL THEN 110 - 10 * pattern_group
        WHEN class LIKE '%listed%' THEN 75
        WHEN regexp_matches(class, 'bm|benchmark') THEN coalesce([35, 40, 50, 60, 70][tens - 4], 30)
        WHEN grade IS NOT NULL THEN 55 - 5 * grade
        WHEN regexp_matches(class, 'maiden|mdn') THEN 20
        WHEN regexp_matches(class, '2yo|2-y-o') THEN 35
        WHEN regexp_matches(class, '3yo|3-y-o') THEN 40
        ELSE CASE track_category WHEN 'Metro' THEN 45 WHEN 'Provincial' THEN 35 ELSE 25 END
        END AS class_rating
    FROM parsed_classes
),
-- Each run numbered from the latest backwards for its horse, its jockey and its trainer.
recent_runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY horse_slug
            ORDER BY race_date DESC, race_id DESC) AS horse_back,
        row_number() OVER (PARTITION BY jockey_slug
            ORDER BY race_date DESC, race_id DESC, horse_slug DESC) AS jockey_back,
        row_number() OVER (PARTITION BY trainer_slug
            ORDER BY race_date DESC, race_id DESC, horse_slug DESC) AS trainer_back
    FROM runs
),
latest_ratings AS (
    SELECT DISTINCT ON (horse_slug) horse_slug, elo_after
    FROM horse_elo_ratings ORDER BY race_date DESC, race_id DESC
),
house_ratings AS (
    WITH RECURSIVE
    rated AS (
        SELECT race_id, horse_slug, race_date, position, lower(race_class) AS class
        FROM race_results JOIN races USING (race_id)
        WHERE horse_slug IS NOT NULL AND position IS NOT NULL AND finish_status = 'FINISHED'
            AND race_date >= DATE '2017-01-01'
        QUALIFY row_number() OVER (PARTITION BY race_id, horse_slug ORDER BY id) = 1
    ),
    changes AS MATERIALIZED (
        SELECT *,
            round(CASE WHEN position = 1 THEN 25.6 WHEN position = 2 THEN 12.8
                       WHEN position = 3 THEN 3.2 WHEN position * 2 <= n THEN -6.4 ELSE -16.0 END
                * CASE WHEN class LIKE '%group 1%' OR class LIKE '%g1%' THEN 1.5
                       WHEN class LIKE '%group%' THEN 1.3
                       WHEN class LIKE '%listed%' THEN 1.2 ELSE 1.0 END
                * CASE WHEN n >= 14 THEN 1.2 WHEN n <= 8 THEN 0.8 ELSE 1.0 END, 2) AS change,
            dense_rank() OVER (PARTITION BY horse_slug ORDER BY race_date) AS day_number,
            race_id = max(race_id) OVER (PARTITION BY horse_slug, race_date) AS ends_day
        FROM (SELECT *, count(*) OVER (PARTITION BY race_id) AS n FROM rated)
    ),
    mornings AS (
        SELECT DISTINCT horse_slug, 1 AS day_number, 1200::DECIMAL(10, 2) AS elo FROM changes
        UNION ALL
        SELECT horse_slug, day_number + 1, least(greatest(elo + change, 600), 2200)
        FROM mornings JOIN changes USING (horse_slug, day_number) WHERE ends_day
    )
    SELECT race_id, horse_slug, race_date, position, n AS total_runners, elo AS elo_before,
        least(greatest(elo + change, 600), 2200)::DECIMAL(10, 2) AS elo_after
    FROM changes JOIN mornings USING (horse_slug, day_number)
)
