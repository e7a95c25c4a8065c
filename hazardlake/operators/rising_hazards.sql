-- Notifications per origin, hazard category and year from the raw join, with
-- the year before found by a self-join and ranks by counting greater changes.
WITH counted AS (
    SELECT c.country AS origin, h.category AS hazard_category,
           CAST(year(n.notification_date) AS INTEGER) AS year, count(DISTINCT n.reference) AS notifications
    FROM notifications n
    JOIN countries c ON c.reference = n.reference AND c.role = 0
    JOIN hazards h ON h.reference = n.reference
    WHERE c.country IS NOT NULL AND h.category IS NOT NULL AND n.notification_date IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT a.*, coalesce(b.notifications, 0) AS previous,
           a.notifications - coalesce(b.notifications, 0) AS change
    FROM counted a
    LEFT JOIN counted b
      ON b.origin = a.origin AND b.hazard_category = a.hazard_category AND b.year = a.year - 1
)
SELECT a.*, CAST(1 + (SELECT count(*) FROM changes b WHERE b.year = a.year AND b.change > a.change) AS INTEGER) AS rank
FROM changes a
