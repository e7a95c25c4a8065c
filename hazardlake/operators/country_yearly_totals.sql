SELECT year, CAST(sum(num_instances) AS BIGINT) AS num_instances
FROM filtered WHERE country = 'Norvalia' GROUP BY year
