SELECT country, CAST(sum(num_instances) AS BIGINT) AS num_instances
FROM filtered WHERE country IS NOT NULL GROUP BY country HAVING sum(num_instances) > 50
