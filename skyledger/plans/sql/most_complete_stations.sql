SELECT country_code, year, element,
       row_number() OVER (
           PARTITION BY country_code, year, element ORDER BY n_days DESC, station_id)::INT AS place,
       station_id, n_days
FROM (
    SELECT country_code, year(date)::INT AS year, element, station_id,
           count(DISTINCT date) AS n_days
    FROM usable_core JOIN stations USING (station_id)
    WHERE country_code IS NOT NULL
    GROUP BY ALL)
QUALIFY place <= 3
