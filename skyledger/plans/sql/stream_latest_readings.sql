SELECT station_id, element, date, data_value, make_timestamp(epoch_us(ingested_at)) AS ingested_at
FROM usable
WHERE element IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, element
    ORDER BY date DESC, usable.ingested_at DESC, data_value DESC) = 1
