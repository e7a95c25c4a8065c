SELECT DISTINCT * FROM (
    SELECT 'notifications' AS table_name, 'duplicate_reference' AS violation, reference AS value
    FROM notifications GROUP BY reference HAVING count(*) > 1
    UNION ALL
    SELECT 'notifications', 'short_reference', reference FROM notifications
    WHERE length(rtrim(reference, ' ')) <= 1
    UNION ALL
    SELECT 'hazards', 'duplicate_id', CAST(id AS VARCHAR) FROM hazards GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'countries', 'duplicate_id', CAST(id AS VARCHAR) FROM countries GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'hazards', 'orphan', reference FROM hazards
    WHERE reference NOT IN (SELECT reference FROM notifications)
    UNION ALL
    SELECT 'countries', 'orphan', reference FROM countries
    WHERE reference NOT IN (SELECT reference FROM notifications)
    UNION ALL
    SELECT 'countries', 'bad_role', reference FROM countries WHERE role IS NULL OR role NOT IN (0, 1, 2)
) t
