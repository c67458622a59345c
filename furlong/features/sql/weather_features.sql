SELECT race_id, location, race_weather,
    (race_weather ILIKE '%rain%')::INT AS is_wet_weather,
    CASE location
        WHEN 'HK' THEN [17, 17, 20, 24, 27, 29, 31, 31, 29, 26, 22, 18][month(race_date)]
        WHEN 'AU' THEN [28, 27, 24, 20, 16, 13, 12, 14, 17, 20, 23, 26][month(race_date)]
        ELSE 20 END AS estimated_temperature
FROM card
