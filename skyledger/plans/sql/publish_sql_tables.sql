WITH filled AS (
    UNPIVOT (
        SELECT 'countries' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM countries
        UNION ALL BY NAME
        SELECT 'states' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM states
        UNION ALL BY NAME
        SELECT 'stations' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM stations
        UNION ALL BY NAME
        SELECT 'weather' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM weather)
    ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
),
keys (parent, column_name) AS (
    VALUES ('countries', 'country_code'), ('states', 'state_code'), ('stations', 'station_id')
)
SELECT f.table_name, f.column_name, n_rows, n_filled,
       coalesce(t.note, '') AS table_comment, coalesce(c.note, '') AS note,
       coalesce(parent = f.table_name, false) AS is_primary_key,
       CASE WHEN parent <> f.table_name THEN parent || '.' || f.column_name END AS refers_to
FROM filled f
LEFT JOIN keys k ON k.column_name = f.column_name
LEFT JOIN catalog_notes c ON c.table_name = f.table_name AND c.column_name = f.column_name
LEFT JOIN catalog_notes t ON t.table_name = f.table_name AND t.column_name IS NULL
