SELECT country_code, country, count(station_id) AS n_stations
FROM countries LEFT JOIN stations USING (country_code)
GROUP BY ALL
