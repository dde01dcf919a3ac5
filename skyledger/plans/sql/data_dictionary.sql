SELECT table_name, column_name, ordinal_position::INT AS position,
       CASE data_type
           WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
           WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type)
       END AS data_type,
       coalesce(note, '') AS note,
       CASE WHEN note <> '' THEN 'OK' ELSE 'MISSING' END AS status
FROM information_schema.columns LEFT JOIN catalog_notes USING (table_name, column_name)
WHERE table_name IN ('countries', 'states', 'stations', 'weather')
