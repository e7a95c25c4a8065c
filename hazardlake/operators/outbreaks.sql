-- Every notification in order; a new series starts after more than 30 days.
WITH found AS (
    SELECT DISTINCT n.reference, lower(trim(c.country, E' \t\n\r\x0b\x0c')) AS origin,
           lower(trim(n.product_category, E' \t\n\r\x0b\x0c')) AS product_category,
           lower(trim(h.substance_hazard, E' \t\n\r\x0b\x0c')) AS substance, n.notification_date AS day,
           CASE WHEN strpos(n.notification_from, '(') >= 2
                THEN left(n.notification_from, strpos(n.notification_from, '(') - 2) END AS reporter
    FROM notifications n
    JOIN countries c ON c.reference = n.reference AND c.role = 0
    JOIN hazards h ON h.reference = n.reference
    WHERE n.notification_date <> DATE '1900-01-01'
),
marked AS (
    SELECT *, CASE WHEN day - lag(day) OVER w <= 30 THEN 0 ELSE 1 END AS starts
    FROM found WHERE origin <> '' AND product_category <> '' AND substance <> ''
    WINDOW w AS (PARTITION BY origin, product_category, substance ORDER BY day, reference)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY origin, product_category, substance ORDER BY day, reference) AS number
    FROM marked
)
SELECT origin, product_category, substance, min(day) AS first_date, max(day) AS last_date,
       count(*) AS notifications, count(DISTINCT reporter) AS reporters
FROM numbered GROUP BY origin, product_category, substance, number HAVING count(*) >= 2
