SELECT state_code, state, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) > 1 THEN regr_slope(depth, year) END AS slope_mm_per_year
FROM (
    SELECT state_code, state, year(date)::INT AS year, avg(data_value) AS depth
    FROM usable JOIN stations USING (station_id) JOIN states USING (state_code)
    WHERE element = 'SNWD' AND month(date) = 1 AND elevation > 3048
    GROUP BY ALL)
GROUP BY ALL
