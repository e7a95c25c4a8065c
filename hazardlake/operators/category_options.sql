SELECT notification_category, ord,
       CAST(row_number() OVER (ORDER BY ord ASC, notification_category ASC NULLS FIRST) AS INTEGER) AS position
FROM (SELECT 'All' AS notification_category, 0 AS ord
      UNION ALL
      SELECT DISTINCT notification_category, 1 AS ord FROM notifications) t
