WITH cells AS (
    SELECT 'countries' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM countries)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'states', * FROM (SELECT COLUMNS(*)::VARCHAR FROM states)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stations', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stations)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather', * FROM (SELECT COLUMNS(*)::VARCHAR FROM weather)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT *, NOT (required AND n_null > 0) AS passed
FROM (
    SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_null,
           count(*) FILTER (cell = '') AS n_empty,
           table_name || '.' || column_name
               IN ('countries.country_code', 'states.state_code', 'stations.station_id') AS required
    FROM cells
    GROUP BY table_name, column_name)
