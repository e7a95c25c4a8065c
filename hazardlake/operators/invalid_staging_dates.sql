SELECT 'stg_notifications' AS table_name, reference, 'notification_date' AS column_name,
       notification_date AS value, batch_id
FROM stg_notifications
WHERE notification_date IS NOT NULL AND trim(notification_date, E' \t\n\r\x0b\x0c') <> ''
  AND (NOT regexp_matches(notification_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
       OR try_strptime(notification_date, '%d/%m/%Y') IS NULL)
UNION ALL
SELECT 'stg_notifications', reference, 'last_update', last_update, batch_id
FROM stg_notifications
WHERE last_update IS NOT NULL AND trim(last_update, E' \t\n\r\x0b\x0c') <> ''
  AND (NOT regexp_matches(last_update, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
       OR try_strptime(last_update, '%d/%m/%Y') IS NULL)
UNION ALL
SELECT 'stg_hazards', reference, 'sampling_date', sampling_date, batch_id
FROM stg_hazards
WHERE sampling_date IS NOT NULL AND trim(sampling_date, E' \t\n\r\x0b\x0c') <> ''
  AND (NOT regexp_matches(sampling_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
       OR try_strptime(sampling_date, '%d-%m-%Y') IS NULL)
