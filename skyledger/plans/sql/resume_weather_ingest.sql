SELECT station_id, element, count(*) AS n_rows, sum(data_value)::BIGINT AS value_sum,
       max(date) AS last_date
FROM delivered
WHERE earliest
GROUP BY ALL
