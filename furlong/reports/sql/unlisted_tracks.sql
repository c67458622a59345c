SELECT track_name, count(*) AS races, max(race_date) AS last_race_date,
    (SELECT min(standard_name) FROM tracks t
     WHERE lower(trim(t.track_name, ' ')) = lower(trim(r.track_name, ' '))) AS probable_track
FROM races r
WHERE track_name IS NOT NULL AND track_name NOT IN (SELECT track_name FROM tracks)
GROUP BY track_name
