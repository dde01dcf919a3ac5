SELECT *, n_keyless_rows + n_duplicate_keys = 0 AS passed
FROM (
    SELECT table_name, count(*) AS n_rows, count(*) - count(code) AS n_keyless_rows,
           count(DISTINCT code) FILTER (n_copies > 1) AS n_duplicate_keys
    FROM (
        SELECT *, count(*) OVER (PARTITION BY table_name, code) AS n_copies
        FROM (
            SELECT 'countries' AS table_name, nullif(country_code, '') AS code FROM countries
            UNION ALL SELECT 'states', nullif(state_code, '') FROM states
            UNION ALL SELECT 'stations', nullif(station_id, '') FROM stations))
    GROUP BY ALL)
