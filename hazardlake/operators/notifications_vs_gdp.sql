SELECT g.country, g.value, g.year, CAST(count(DISTINCT r.reference) AS BIGINT) AS num_instances
FROM reporters r JOIN gdp_rows g ON g.country = r.country AND g.year = r.year
GROUP BY g.country, g.value, g.year
