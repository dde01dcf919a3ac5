WITH upserts AS (
    SELECT station_id, date, element, max(data_value) AS data_value
    FROM delivered
    WHERE newest AND station_id IS NOT NULL AND date IS NOT NULL AND element IS NOT NULL
    GROUP BY ALL
)
SELECT year(date)::INT AS year, count(*) AS n_rows, sum(data_value)::BIGINT AS value_sum,
       count(*) FILTER (fate = 'updated') AS n_updated,
       count(*) FILTER (fate = 'inserted') AS n_inserted
FROM (
    SELECT date, data_value, 'kept' AS fate
    FROM weather ANTI JOIN upserts USING (station_id, date, element)
    UNION ALL
    SELECT date, data_value, 'updated'
    FROM upserts SEMI JOIN weather USING (station_id, date, element)
    UNION ALL
    SELECT date, data_value, 'inserted'
    FROM upserts ANTI JOIN weather USING (station_id, date, element))
GROUP BY ALL
