SELECT 'stg_notifications' AS table_name, batch_id, count(*) AS rows, count(DISTINCT reference) AS "references"
FROM stg_notifications GROUP BY batch_id
UNION ALL
SELECT 'stg_hazards', batch_id, count(*), count(DISTINCT reference) FROM stg_hazards GROUP BY batch_id
UNION ALL
SELECT 'stg_countries', batch_id, count(*), count(DISTINCT reference) FROM stg_countries GROUP BY batch_id
