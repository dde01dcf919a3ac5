WITH centred AS (
    SELECT *, median(data_value::DOUBLE) OVER months AS median_value
    FROM (
        SELECT DISTINCT station_id, date, element, data_value
        FROM usable
        WHERE element IN ('TMAX', 'TMIN'))
    WINDOW months AS (PARTITION BY station_id, element, month(date))
    QUALIFY count(*) OVER months >= 20
)
SELECT *, median(abs(data_value - median_value)) OVER months AS mad
FROM centred
WINDOW months AS (PARTITION BY station_id, element, month(date))
QUALIFY mad > 0 AND abs(data_value - median_value) > 6 * mad
