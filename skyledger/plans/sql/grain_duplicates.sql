SELECT station_id, date, element, count(*) AS n_rows, count(DISTINCT data_value) AS n_values,
       count(DISTINCT source_file_path) AS n_files, min(data_value) AS min_value,
       max(data_value) AS max_value
FROM weather
WHERE station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
