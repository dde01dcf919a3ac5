WITH stored_keys AS (
    SELECT source_file_path AS file_path, station_id, date, element, max(data_value) AS stored_value
    FROM weather
    WHERE source_file_path IN (SELECT file_path FROM weather_files)
    GROUP BY ALL
),
delivered_keys AS (
    SELECT file_path, station_id, date, element, max(data_value) AS delivered_value
    FROM delivered
    WHERE newest AND file_path IN (SELECT source_file_path FROM weather)
    GROUP BY ALL
)
SELECT file_path, station_id, date, element, stored_value, delivered_value,
       CASE WHEN stored_value IS NULL THEN 'added' WHEN delivered_value IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM stored_keys FULL JOIN delivered_keys USING (file_path, station_id, date, element)
WHERE station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
  AND stored_value IS DISTINCT FROM delivered_value
