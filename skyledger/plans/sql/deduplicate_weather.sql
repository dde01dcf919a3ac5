SELECT station_id, date, element, data_value,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at,
       count(*) OVER (PARTITION BY station_id, date, element) AS n_versions
FROM weather
WHERE station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, date, element
    ORDER BY weather.ingested_at DESC, data_value DESC NULLS LAST) = 1
