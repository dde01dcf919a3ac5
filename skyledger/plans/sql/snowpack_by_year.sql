SELECT *, avg_snwd_mm - lag(avg_snwd_mm) OVER (ORDER BY year) AS change_mm
FROM (
    SELECT year(date)::INT AS year, avg(data_value) AS avg_snwd_mm, count(*) AS n_obs,
           count(DISTINCT station_id) AS n_stations
    FROM usable JOIN stations USING (station_id) JOIN states USING (state_code)
    WHERE element = 'SNWD' AND month(date) = 1 AND state = 'COLORADO' AND elevation > 3048
    GROUP BY ALL)
