SELECT horse_slug, horse_name, total_races, wins, places, last_race_date, win_percentage,
    place_percentage, false AS inserted
FROM horses
UNION ALL
SELECT horse_slug,
    array_to_string([upper(word[1]) || lower(word[2:])
                     FOR word IN string_split(replace(horse_slug, '-', ' '), ' ')], ' '),
    count(*)::INT, sum(won)::INT, sum(placed)::INT, max(race_date),
    round(round(1e4 * sum(won) / count(*)) / 100)::SMALLINT,
    round(round(1e4 * sum(placed) / count(*)) / 100)::SMALLINT, true
FROM runs ANTI JOIN horses USING (horse_slug)
GROUP BY horse_slug
