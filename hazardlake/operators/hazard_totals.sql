SELECT hazard_category, num_instances,
       CAST(row_number() OVER (ORDER BY num_instances DESC, hazard_category ASC) AS INTEGER) AS rank
FROM (SELECT hazard_category, CAST(sum(num_instances) AS BIGINT) AS num_instances
      FROM filtered WHERE hazard_category IS NOT NULL GROUP BY hazard_category) t
