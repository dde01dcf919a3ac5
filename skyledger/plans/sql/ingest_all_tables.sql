WITH loaded (table_name, n_rows, column_names) AS (
    SELECT 'countries', count(*), ['country_code', 'country'] FROM country_lines
    UNION ALL
    SELECT 'states', count(*), ['state_code', 'state'] FROM state_lines
    UNION ALL
    SELECT 'stations', count(*),
           ['station_id', 'country_code', 'latitude', 'longitude', 'elevation', 'state_code',
            'station_name', 'gsn_flag', 'hcn_crn_flag', 'wmo_id']
    FROM good_station_lines
    UNION ALL
    SELECT 'weather', count(*),
           ['station_id', 'date', 'data_value', 'm_flag', 'q_flag', 's_flag', 'obs_time', 'element',
            'source_file_path', 'source_file_modification_time', 'ingested_at']
    FROM delivered
    WHERE earliest
)
SELECT table_name, n_rows, len(column_names)::INT AS n_columns,
       count(*) FILTER (note <> '' AND list_contains(column_names, column_name))::INT
           AS n_commented,
       max(note) FILTER (column_name IS NULL) AS table_comment,
       3 AS n_tags
FROM loaded LEFT JOIN catalog_notes USING (table_name)
GROUP BY table_name, n_rows, column_names
