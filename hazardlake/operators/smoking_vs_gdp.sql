SELECT t.year, g.country, g.value, avg(t.data_value) AS perc_smoke
FROM tobacco_indicators t JOIN gdp_rows g ON g.country = t.country AND g.year = t.year
WHERE t.indicator = 'Percentage of youth who currently smoke cigarettes'
GROUP BY t.year, g.country, g.value
