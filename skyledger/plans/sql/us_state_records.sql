SELECT state_code, element, state, day_value AS record_value, date, station_id, station_name,
       count(*) OVER (PARTITION BY state_code, element, day_value) AS n_times
FROM day_values JOIN stations USING (station_id) JOIN us_states USING (state_code)
QUALIFY row_number() OVER (
    PARTITION BY state_code, element
    ORDER BY CASE element WHEN 'TMIN' THEN day_value END, day_value DESC, date, station_id) = 1
