SELECT try_cast(regexp_extract(file_path, '(^|/)([0-9]{4})[.]csv$', 2) AS INT) AS file_year,
       element, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       sum(data_value)::BIGINT AS value_sum
FROM delivered
WHERE newest AND file_year BETWEEN 1900 AND 2024
GROUP BY ALL
