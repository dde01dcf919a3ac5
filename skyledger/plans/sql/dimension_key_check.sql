SELECT *, CASE WHEN key_value = '' THEN 'blank' WHEN n_distinct_lines = 1 THEN 'repeated'
               ELSE 'conflicting' END AS problem
FROM (
    SELECT table_name, trim(code, ' ') AS key_value, count(*) AS n_lines,
           count(DISTINCT rtrim(line, ' ')) AS n_distinct_lines
    FROM (
        SELECT 'countries' AS table_name, line[1:2] AS code, line FROM country_lines
        UNION ALL SELECT 'states', line[1:2], line FROM state_lines
        UNION ALL SELECT 'stations', line[1:11], line FROM station_lines)
    GROUP BY ALL)
WHERE key_value = '' OR n_lines > 1
