WITH judged AS (
    SELECT *, month(date) AS month,
           CASE WHEN station_id IS NULL OR date IS NULL OR element IS NULL OR data_value IS NULL
                    THEN 'incomplete'
                WHEN q_flag IS NOT NULL THEN 'flagged'
                WHEN element IN ('TMAX', 'TMIN') AND data_value NOT BETWEEN -894 AND 577
                  OR element IN ('PRCP', 'SNOW', 'SNWD') AND data_value < 0 THEN 'bounds'
                WHEN element IN ('PRCP', 'SNOW', 'SNWD') AND data_value > 0 AND m_flag = 'T'
                    THEN 'naught'
           END AS fault
    FROM weather
),
temperatures AS (SELECT * FROM judged WHERE fault IS NULL AND element IN ('TMAX', 'TMIN')),
lows AS (
    SELECT station_id, date, min(data_value) AS low FROM temperatures
    WHERE element = 'TMIN' GROUP BY ALL
),
bodies AS (
    SELECT *, sum(coalesce(step >= 100, false)::INT)
                  OVER (PARTITION BY station_id, element, month ORDER BY data_value) AS body
    FROM (SELECT *, data_value - lag(data_value)
                        OVER (PARTITION BY station_id, element, month ORDER BY data_value) AS step
          FROM temperatures)
),
main AS (
    SELECT station_id, element, month, min(data_value) AS lowest, max(data_value) AS highest
    FROM bodies GROUP BY station_id, element, month, body
    QUALIFY row_number() OVER (
        PARTITION BY station_id, element, month ORDER BY count(DISTINCT date) DESC, body) = 1
)
SELECT year(date)::INT AS year, element,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN element = 'SNOW' AND data_value > 0 AND low >= 70 THEN 'warm_snow'
            WHEN data_value NOT BETWEEN lowest AND highest THEN 'gap'
            ELSE 'clean' END AS verdict,
       count(*) AS n_rows
FROM judged
LEFT JOIN lows USING (station_id, date)
LEFT JOIN main USING (station_id, element, month)
GROUP BY ALL
