WITH donors AS (SELECT DISTINCT station_id FROM highs),
nearest_donors AS (
    SELECT station_id, other_id AS donor_id, round(metres)::BIGINT AS distance_m
    FROM distances
    WHERE other_id IN (SELECT station_id FROM donors) AND round(metres) <= 50000
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_m, donor_id) = 1
)
SELECT station_id, donor_id, distance_m
FROM located ANTI JOIN donors USING (station_id) LEFT JOIN nearest_donors USING (station_id)
