SELECT station_id, element, date_trunc('month', date)::DATE AS month_start, count(*) AS n_obs,
       sum(data_value)::BIGINT AS value_sum, min(data_value) AS min_value,
       max(data_value) AS max_value
FROM usable
WHERE element IS NOT NULL
GROUP BY ALL
