SELECT hazard_category, ord,
       CAST(row_number() OVER (ORDER BY ord ASC, hazard_category ASC NULLS FIRST) AS INTEGER) AS position
FROM (SELECT 'All' AS hazard_category, 0 AS ord
      UNION ALL
      SELECT DISTINCT category AS hazard_category, 1 AS ord FROM hazards) t
