SELECT DISTINCT year, (SELECT min(year) FROM facts) AS min_year, (SELECT max(year) FROM facts) AS max_year
FROM facts WHERE year IS NOT NULL
