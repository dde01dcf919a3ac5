WITH state_years AS (
    SELECT state_code, year, state, count(*) AS n_stations, avg(mean_c) AS avg_high_c
    FROM full_years JOIN stations USING (station_id) JOIN us_states USING (state_code)
    GROUP BY ALL
)
SELECT this.*, previous.avg_high_c AS prev_high_c
FROM state_years this
LEFT JOIN state_years previous
    ON previous.state_code = this.state_code AND previous.year = this.year - 1
