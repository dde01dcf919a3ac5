SELECT station_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM weather
WHERE station_id IS NOT NULL
GROUP BY station_id
QUALIFY 100 * approx_rows >= total_rows
