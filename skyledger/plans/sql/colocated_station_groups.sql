WITH RECURSIVE links AS MATERIALIZED (
    SELECT station_id, other_id FROM distances WHERE metres <= 500
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.station_id, links.other_id
    FROM reached JOIN links ON links.station_id = reached.other_id
)
SELECT station_id, min(other_id) AS site_id, count(*) AS site_size FROM reached GROUP BY ALL
