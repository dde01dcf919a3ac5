SELECT station_id, date, element, data_value, q_flag, source_file_path, station_name, country
FROM weather LEFT JOIN stations USING (station_id) LEFT JOIN countries USING (country_code)
WHERE q_flag IS NOT NULL
