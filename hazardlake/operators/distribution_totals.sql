SELECT country, num_instances,
       CAST(row_number() OVER (ORDER BY num_instances DESC, country ASC) AS INTEGER) AS rank
FROM (SELECT distribution AS country, CAST(sum(num_instances) AS BIGINT) AS num_instances
      FROM filtered WHERE distribution IS NOT NULL GROUP BY distribution) t
