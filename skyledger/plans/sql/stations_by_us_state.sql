SELECT state_code, state, count(station_id) AS n_stations,
       count(*) FILTER (station_id IN (SELECT station_id FROM weather)) AS n_reporting
FROM us_states LEFT JOIN stations USING (state_code)
GROUP BY state_code, state
