WITH loaded AS (
    SELECT *, year(make_timestamp(epoch_us(ingested_at)))::INT AS load_year FROM weather
)
SELECT load_year,
       (SELECT count(*) FROM loaded e WHERE e.load_year <= l.load_year) AS n_rows_visible,
       (SELECT count(DISTINCT station_id) FROM loaded e WHERE e.load_year <= l.load_year)
           AS n_stations_visible,
       count(*) AS n_rows, sum(data_value)::BIGINT AS value_sum,
       min(date) AS first_date, max(date) AS last_date
FROM loaded l
GROUP BY load_year
