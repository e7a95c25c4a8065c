-- Distinct findings from the raw join; ranks by counting greater rows.
WITH findings AS (
    SELECT DISTINCT n.reference, lower(trim(c.country, E' \t\n\r\x0b\x0c')) AS origin,
           lower(trim(n.product, E' \t\n\r\x0b\x0c')) AS product,
           lower(trim(h.substance_hazard, E' \t\n\r\x0b\x0c')) AS substance, n.notification_date
    FROM notifications n
    JOIN countries c ON c.reference = n.reference AND c.role = 0
    JOIN hazards h ON h.reference = n.reference
),
valid AS (SELECT * FROM findings WHERE origin <> '' AND product <> '' AND substance <> ''),
listed AS (
    SELECT origin, product, substance, count(*) AS notifications, max(notification_date) AS latest
    FROM valid GROUP BY ALL HAVING count(*) * 10000 >= (SELECT count(*) FROM valid)
)
SELECT *, CAST(rank() OVER (ORDER BY notifications DESC) AS INTEGER) AS rank FROM listed
