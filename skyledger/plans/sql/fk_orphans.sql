SELECT fk, orphan_value, count(*) AS n_rows
FROM (
    SELECT 'fk_stations_country' AS fk, country_code AS orphan_value
    FROM stations ANTI JOIN countries USING (country_code)
    UNION ALL
    SELECT 'fk_stations_state', state_code FROM stations ANTI JOIN states USING (state_code)
    UNION ALL
    SELECT 'fk_weather_station', station_id FROM weather ANTI JOIN stations USING (station_id))
WHERE orphan_value <> ''
GROUP BY ALL
