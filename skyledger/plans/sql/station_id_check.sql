SELECT *
FROM (
    SELECT id AS station_id,
           length(id) <> 11 AS bad_length,
           NOT regexp_full_match(id[3:3], '[01CEMNRSW]') AS bad_network,
           id[1:2] NOT IN (SELECT country_code FROM countries) OR id IN (
               SELECT station_id FROM stations WHERE country_code IS DISTINCT FROM station_id[1:2]
           ) AS bad_prefix,
           id IN (SELECT station_id FROM stations) AS is_listed,
           (SELECT count(*) FROM weather WHERE weather.station_id = id) AS n_obs
    FROM (SELECT station_id AS id FROM stations UNION SELECT station_id FROM weather)
    WHERE id IS NOT NULL)
WHERE bad_length OR bad_network OR bad_prefix
