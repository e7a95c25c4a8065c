SELECT country, num_instances,
       CAST(row_number() OVER (ORDER BY num_instances DESC, country ASC) AS INTEGER) AS rank
FROM (SELECT country, CAST(sum(num_instances) AS BIGINT) AS num_instances
      FROM filtered WHERE country IS NOT NULL GROUP BY country) t
