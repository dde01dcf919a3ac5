SELECT *
FROM (
    SELECT *, list_sum(
               [day(make_date(y, 3, 1) - 1) FOR y IN generate_series(first_year, last_year)]
           )::BIGINT AS expected_days
    FROM (
        SELECT station_id, min(year(date))::INT AS first_year, max(year(date))::INT AS last_year,
               count(*) AS n_days
        FROM highs
        WHERE month(date) = 2
        GROUP BY ALL))
WHERE first_year < last_year AND 10 * n_days >= 9 * expected_days
