SELECT year, CAST(sum(num_instances) AS BIGINT) AS num_instances FROM filtered GROUP BY year
