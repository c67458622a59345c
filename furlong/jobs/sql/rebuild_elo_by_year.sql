WITH dated AS (
    SELECT *, year(race_date) AS season, min(year(race_date)) OVER (PARTITION BY horse_slug) AS debut
    FROM house_ratings
)
SELECT season::INT AS year, count(horse_slug) AS records, count(DISTINCT horse_slug) AS horses,
    min(elo_after) AS min_elo, max(elo_after) AS max_elo, sum(elo_after)::DECIMAL(20, 2) AS sum_elo,
    count(DISTINCT horse_slug) FILTER (debut < season) AS carried_horses
FROM range(2017, 2027) seasons(season) LEFT JOIN dated USING (season)
GROUP BY season
