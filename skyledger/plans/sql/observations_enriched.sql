SELECT station_id, date, element, data_value, q_flag, station_name, latitude, longitude, elevation,
       country, state
FROM weather
JOIN stations USING (station_id)
JOIN countries USING (country_code)
LEFT JOIN states USING (state_code)
