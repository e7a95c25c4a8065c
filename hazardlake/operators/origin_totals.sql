SELECT country, num_instances,
       CAST(row_number() OVER (ORDER BY num_instances DESC, country ASC) AS INTEGER) AS rank
FROM (SELECT origin AS country, CAST(sum(num_instances) AS BIGINT) AS num_instances
      FROM filtered WHERE origin IS NOT NULL GROUP BY origin) t
