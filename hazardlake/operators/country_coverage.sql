-- Rows naming each country in four sources, one row per name and source first.
WITH named AS (
    SELECT 'n' AS source, CASE WHEN strpos(notification_from, '(') >= 2
        THEN left(notification_from, strpos(notification_from, '(') - 2) END AS name FROM notifications
    UNION ALL SELECT 'f', country FROM countries
    UNION ALL SELECT 'g', country_name FROM gdp
    UNION ALL SELECT 't', country FROM tobacco_indicators
),
keyed AS (
    SELECT *, lower(trim(name, E' \t\n\r\x0b\x0c')) AS country,
           name IN (SELECT name FROM named WHERE source = 'n' AND name IS NOT NULL)
           AND name IN (SELECT name FROM named WHERE source = 'g' AND name IS NOT NULL)
           AND name IN (SELECT name FROM named WHERE source = 't' AND name IS NOT NULL) AS linked
    FROM named WHERE name IS NOT NULL
)
SELECT country,
       count(*) FILTER (source = 'n') AS notifications,
       count(*) FILTER (source = 'f') AS flagged,
       count(*) FILTER (source = 'g') AS gdp_rows,
       count(*) FILTER (source = 't') AS tobacco_rows,
       count(DISTINCT name) AS spellings,
       bool_or(linked) AS joins
FROM keyed WHERE country <> '' GROUP BY country
