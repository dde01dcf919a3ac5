WITH records AS (
    SELECT station_id, min(year(date)) AS first_year, max(year(date)) AS last_year,
           list(DISTINCT year(date)) AS reported
    FROM weather
    WHERE station_id IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
),
all_years AS (SELECT unnest(generate_series(min(first_year), max(last_year))) AS year FROM records)
SELECT year::INT AS year,
       count(*) FILTER (list_contains(reported, year)) AS n_reporting,
       count(*) FILTER (first_year = year) AS n_started,
       count(*) FILTER (last_year = year) AS n_ended,
       count(*) FILTER (last_year > year AND NOT list_contains(reported, year)) AS n_silent,
       count(*) AS n_ever
FROM all_years JOIN records ON first_year <= year
GROUP BY 1
