SELECT source_file_path, is_new, count(*) AS n_rows, sum(data_value)::BIGINT AS value_sum,
       min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT source_file_path, false AS is_new, data_value, date FROM weather
    UNION ALL
    SELECT file_path, true, data_value, date FROM delivered
    WHERE earliest AND file_path NOT IN (SELECT source_file_path FROM weather))
GROUP BY ALL
