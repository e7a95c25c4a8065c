, vs AS (
    SELECT g.country, g.value, g.year FROM reporters r
    JOIN gdp_rows g ON g.country = r.country AND g.year = r.year
    GROUP BY g.country, g.value, g.year
)
SELECT DISTINCT year, (SELECT min(year) FROM vs) AS min_year, (SELECT max(year) FROM vs) AS max_year
FROM vs WHERE year IS NOT NULL
