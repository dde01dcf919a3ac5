WITH expected AS (
    SELECT station_id, unnest(['TMAX', 'TMIN', 'PRCP', 'SNOW', 'SNWD']) AS element FROM stations
),
in_month AS (SELECT * FROM usable_core WHERE year(date) = 2023 AND month(date) = 2)
SELECT station_id, element,
       EXISTS (
           SELECT 1 FROM usable WHERE station_id = e.station_id AND element = e.element
       ) AS reported_ever,
       EXISTS (SELECT 1 FROM in_month WHERE station_id = e.station_id) AS station_active
FROM expected e ANTI JOIN in_month USING (station_id, element)
