WITH judged AS (
    SELECT table_name,
           CASE WHEN column_name IS NOT NULL AND ordinal_position IS NULL THEN 'skipped'
                WHEN note IS NULL THEN 'failed' ELSE 'applied' END AS outcome
    FROM catalog_notes LEFT JOIN information_schema.columns USING (table_name, column_name)
)
SELECT table_name, count(*) FILTER (outcome = 'applied') AS n_applied,
       count(*) FILTER (outcome = 'skipped') AS n_skipped,
       count(*) FILTER (outcome = 'failed') AS n_failed,
       'climate-demos' AS managed_by, 'sources' AS area, 'weather' AS dir_name
FROM (SELECT unnest(['countries', 'states', 'stations', 'weather']) AS table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
