SELECT source_file_path, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       min(date) AS first_date, max(date) AS last_date,
       make_timestamp(epoch_us(max(ingested_at))) AS last_ingested_at,
       floor(max(epoch_us(ingested_at) - epoch_us(source_file_modification_time)) / 1e6)::BIGINT
           AS max_delay_seconds
FROM weather
GROUP BY ALL
