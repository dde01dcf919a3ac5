SELECT *, header_ok AND n_bad_lines = 0 AS accepted
FROM (
    SELECT file_id, weather_files.file_path, count(line) AS n_lines,
           count(*) FILTER (bad_date) AS n_bad_date, count(*) FILTER (bad_value) AS n_bad_value,
           count(*) FILTER (bad_date OR bad_value) AS n_bad_lines,
           coalesce(list_has_all(
               string_split(header_line, ','),
               ['ID', 'DATE', 'ELEMENT', 'DATA_VALUE', 'M_FLAG', 'Q_FLAG', 'S_FLAG', 'OBS_TIME']
           ), false) AS header_ok
    FROM weather_files LEFT JOIN delivered_lines USING (file_id)
    GROUP BY ALL)
