, parents AS (SELECT reference FROM notifications UNION SELECT reference FROM latest),
c_newest AS (SELECT reference, max(batch_id) AS b FROM stg_countries GROUP BY reference),
c_fresh AS (
    SELECT DISTINCT s.reference, s.country, s.role
    FROM stg_countries s JOIN c_newest n ON s.reference = n.reference AND s.batch_id = n.b
    WHERE s.reference IN (SELECT reference FROM parents)
),
c_kept AS (SELECT * FROM countries WHERE reference NOT IN (SELECT reference FROM stg_countries)),
h_typed AS (
    SELECT reference, substance_hazard, category, analytical_result, units, batch_id,
        CASE WHEN sampling_date IS NULL OR trim(sampling_date, E' \t\n\r\x0b\x0c') = '' THEN NULL
             WHEN regexp_matches(sampling_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
             THEN CAST(try_strptime(sampling_date, '%d-%m-%Y') AS DATE) END AS sd,
        (sampling_date IS NOT NULL AND trim(sampling_date, E' \t\n\r\x0b\x0c') <> ''
         AND (NOT regexp_matches(sampling_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
              OR try_strptime(sampling_date, '%d-%m-%Y') IS NULL)) AS bad
    FROM stg_hazards
),
h_valid AS (SELECT * FROM h_typed WHERE NOT bad),
h_newest AS (SELECT reference, max(batch_id) AS b FROM h_valid GROUP BY reference),
h_fresh AS (
    SELECT DISTINCT v.reference, v.substance_hazard, v.category, v.analytical_result, v.units, v.sd
    FROM h_valid v JOIN h_newest n ON v.reference = n.reference AND v.batch_id = n.b
    WHERE v.reference IN (SELECT reference FROM parents)
),
h_kept AS (SELECT * FROM hazards WHERE reference NOT IN (SELECT reference FROM stg_hazards)),
counts AS (
    SELECT 'notifications' AS table_name,
           (SELECT count(*) FROM stg_notifications) AS staged_rows,
           (SELECT count(*) FROM notifications) AS rows_before,
           (SELECT count(*) FROM notifications WHERE reference NOT IN (SELECT reference FROM latest))
             + (SELECT count(*) FROM latest) AS rows_after
    UNION ALL
    SELECT 'countries', (SELECT count(*) FROM stg_countries), (SELECT count(*) FROM countries),
           (SELECT count(*) FROM c_kept) + (SELECT count(*) FROM c_fresh)
    UNION ALL
    SELECT 'hazards', (SELECT count(*) FROM stg_hazards), (SELECT count(*) FROM hazards),
           (SELECT count(*) FROM h_kept) + (SELECT count(*) FROM h_fresh)
)
SELECT table_name, CAST(staged_rows AS BIGINT) AS staged_rows, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(rows_after AS BIGINT) AS rows_after, CAST(rows_after - rows_before AS BIGINT) AS rows_added
FROM counts
