SELECT g.country, g.value, CAST(count(DISTINCT r.reference) AS BIGINT) AS num_instances,
       avg(t.data_value) AS perc_smoke
FROM reporters r
JOIN gdp_rows g ON g.country = r.country AND g.year = r.year
JOIN tobacco_indicators t ON t.country = g.country AND t.year = g.year
WHERE t.indicator = 'Percentage of youth who currently smoke cigarettes'
GROUP BY g.country, g.value
