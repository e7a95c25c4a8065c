, parents AS (SELECT reference FROM notifications UNION SELECT reference FROM latest)
SELECT 'stg_hazards' AS table_name, reference, count(*) AS rows
FROM stg_hazards WHERE reference NOT IN (SELECT reference FROM parents) GROUP BY reference
UNION ALL
SELECT 'stg_countries' AS table_name, reference, count(*) AS rows
FROM stg_countries WHERE reference NOT IN (SELECT reference FROM parents) GROUP BY reference
