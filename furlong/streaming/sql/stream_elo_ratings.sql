SELECT horse_slug, count(*) AS rated_races, max(race_date) AS last_race_date,
    last(elo_after ORDER BY race_date, race_id) AS current_elo
FROM house_ratings
GROUP BY horse_slug
