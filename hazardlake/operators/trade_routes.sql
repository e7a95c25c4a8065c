-- Distinct references per pair from a self-join of the raw rows.
WITH origins AS (SELECT DISTINCT reference, country FROM countries WHERE role = 0 AND country IS NOT NULL),
reached AS (SELECT DISTINCT reference, country FROM countries WHERE role IN (1, 2) AND country IS NOT NULL),
totals AS (SELECT country, count(*) AS n FROM origins GROUP BY country)
SELECT o.country AS origin, r.country AS destination, count(*) AS notifications,
       t.n AS origin_notifications, count(*) / t.n AS share
FROM origins o JOIN reached r USING (reference) JOIN totals t ON t.country = o.country
GROUP BY o.country, r.country, t.n
