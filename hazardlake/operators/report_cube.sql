-- Facts of each role, grouped by every subset of the three filters.
, viewed AS (
    SELECT 'all' AS role, country AS c, * FROM facts
    UNION ALL SELECT 'reporter', reported_by, * FROM facts
    UNION ALL SELECT 'origin', origin, * FROM facts
    UNION ALL SELECT 'distribution', distribution, * FROM facts
)
SELECT role, year, c AS country, notification_category, hazard_category, CAST(count(*) AS BIGINT) AS num_instances
FROM viewed WHERE year IS NOT NULL
GROUP BY role, year, CUBE (c, notification_category, hazard_category)
HAVING (grouping(c) = 1 OR c IS NOT NULL)
   AND (grouping(notification_category) = 1 OR notification_category IS NOT NULL)
   AND (grouping(hazard_category) = 1 OR hazard_category IS NOT NULL)
