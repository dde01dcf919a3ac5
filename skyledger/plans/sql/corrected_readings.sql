SELECT station_id, date, element, ingested_at, new_value,
       lag(new_value) OVER by_load AS old_value,
       lag(ingested_at) OVER by_load AS old_ingested_at
FROM (
    SELECT station_id, date, element, ingested_at, max(data_value) AS new_value
    FROM weather
    WHERE station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
    GROUP BY ALL)
WINDOW by_load AS (PARTITION BY station_id, date, element ORDER BY ingested_at)
QUALIFY old_ingested_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
