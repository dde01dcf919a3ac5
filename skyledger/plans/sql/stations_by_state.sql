SELECT state_code, state, count(station_id) AS n_stations
FROM states LEFT JOIN stations USING (state_code)
GROUP BY ALL
