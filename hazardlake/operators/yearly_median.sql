SELECT year, round_even(CAST(median(num_instances) AS DOUBLE), 2) AS median_instances
FROM (SELECT year, country, sum(num_instances) AS num_instances
      FROM filtered WHERE country IS NOT NULL GROUP BY year, country) t
GROUP BY year
