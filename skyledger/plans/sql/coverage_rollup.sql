WITH station_days AS (
    SELECT DISTINCT year(date)::INT AS year, coalesce(country_code, '') AS country_code,
           coalesce(state_code, '') AS state_code, station_id, date
    FROM usable JOIN stations USING (station_id)
)
SELECT year, level, country_code, state_code, count(DISTINCT station_id) AS n_stations,
       count(*) AS n_station_days,
       count(*) / (count(DISTINCT station_id) * dayofyear(make_date(year, 12, 31))) AS coverage
FROM (
    SELECT year, 'state' AS level, country_code, state_code, station_id FROM station_days
    UNION ALL SELECT year, 'country', country_code, NULL, station_id FROM station_days
    UNION ALL SELECT year, 'world', NULL, NULL, station_id FROM station_days)
GROUP BY year, level, country_code, state_code
