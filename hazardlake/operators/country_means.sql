SELECT country, avg(value) AS value, avg(num_instances) AS num_instances, avg(perc_smoke) AS perc_smoke
FROM (
    SELECT g.country, g.value, count(DISTINCT r.reference) AS num_instances, avg(t.data_value) AS perc_smoke
    FROM reporters r
    JOIN gdp_rows g ON g.country = r.country AND g.year = r.year
    JOIN tobacco_indicators t ON t.country = g.country AND t.year = g.year
    GROUP BY g.country, g.value
) p GROUP BY country
