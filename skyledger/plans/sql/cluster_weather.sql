SELECT station_id, year(date)::INT AS year, count(*) AS n_rows,
       sum(data_value)::BIGINT AS value_sum, min(date) AS first_date, max(date) AS last_date
FROM weather
GROUP BY ALL
