SELECT obs_time,
       CASE WHEN regexp_full_match(obs_time, '[0-9]{4}') AND obs_time <= '2400'
                 AND obs_time[3:4] < '60'
            THEN try_cast(obs_time[1:2] AS INT) * 60 + try_cast(obs_time[3:4] AS INT)
       END AS minute_of_day,
       count(*) AS n_rows, count(DISTINCT station_id) AS n_stations
FROM weather
GROUP BY obs_time
