WITH reporting AS (SELECT * FROM stations SEMI JOIN weather USING (station_id))
SELECT (SELECT count(*) FROM countries) AS n_countries,
       (SELECT count(*) FROM states) AS n_states,
       (SELECT count(*) FROM stations) AS n_stations,
       count(*) AS n_observations,
       (SELECT count(*) FROM reporting) AS n_reporting_stations,
       (SELECT count(*) FROM countries SEMI JOIN reporting USING (country_code))
           AS n_reporting_countries,
       min(date) AS first_date,
       max(date) AS last_date
FROM weather
