WITH listed AS (
    SELECT trim(line[1:11], ' ') AS id, max(line) AS line FROM good_station_lines GROUP BY 1
),
compared AS (
    SELECT station_id,
           latitude IS DISTINCT FROM line[13:20]::DOUBLE
               OR longitude IS DISTINCT FROM line[22:30]::DOUBLE
               OR elevation IS DISTINCT FROM line[32:37]::DOUBLE AS moved,
           station_name IS DISTINCT FROM trim(line[42:71], ' ') AS renamed
    FROM stations JOIN listed ON id = station_id
)
SELECT station_id, 'changed' AS change, moved, renamed FROM compared WHERE moved OR renamed
UNION ALL SELECT id, 'added', NULL, NULL FROM listed ANTI JOIN stations ON id = station_id
UNION ALL SELECT station_id, 'removed', NULL, NULL FROM stations ANTI JOIN listed ON id = station_id
