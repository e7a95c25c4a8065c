-- Fact rows in their naive form: both left joins over the raw child rows,
-- then one row per distinct reference and eight attributes.  Also defines
-- the default dashboard filter (lo < year <= hi over the facts' years).
WITH fact_rows AS (
    SELECT DISTINCT
        n.reference,
        coalesce(c.country,
                 CASE WHEN strpos(n.notification_from, '(') >= 2
                      THEN left(n.notification_from, strpos(n.notification_from, '(') - 2) END) AS country,
        CASE WHEN c.role = 0 THEN c.country END AS origin,
        CASE WHEN c.role IN (1, 2) THEN c.country END AS distribution,
        CASE WHEN strpos(n.notification_from, '(') >= 2
             THEN left(n.notification_from, strpos(n.notification_from, '(') - 2) END AS reported_by,
        CAST(year(n.notification_date) AS INTEGER) AS year,
        n.notification_category,
        h.category AS hazard_category,
        n.product_category
    FROM notifications n
    LEFT JOIN countries c ON c.reference = n.reference
    LEFT JOIN hazards h ON h.reference = n.reference
),
facts AS (
    SELECT country, origin, distribution, reported_by, year, notification_category,
           hazard_category, CAST(1 AS BIGINT) AS num_instances, product_category
    FROM fact_rows
),
bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM facts),
filtered AS (
    SELECT f.* FROM facts f, bounds b WHERE f.year > b.lo AND f.year <= b.hi
)
