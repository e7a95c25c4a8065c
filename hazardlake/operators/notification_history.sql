-- Versions ranked within their date, compared with the one before by text.
, versions AS (
    SELECT reference, last_update, 0 AS staged, CAST(NULL AS BIGINT) AS batch_id, subject, notification_date,
           notification_type, notification_category, notification_source, notification_status, action_taken,
           notification_from, distribution_status, product, product_category, risk_decision
    FROM notifications
    UNION ALL
    SELECT reference, lu, 1, batch_id, subject, nd, notification_type, notification_category,
           notification_source, notification_status, action_taken, notification_from, distribution_status,
           product, product_category, risk_decision
    FROM typed WHERE NOT nd_bad AND NOT lu_bad
),
chosen AS (
    SELECT * FROM versions QUALIFY row_number() OVER (
        PARTITION BY reference, last_update
        ORDER BY staged DESC, batch_id DESC NULLS LAST, subject DESC NULLS LAST, notification_date DESC NULLS LAST,
                 notification_type DESC NULLS LAST, notification_category DESC NULLS LAST,
                 notification_source DESC NULLS LAST, notification_status DESC NULLS LAST,
                 action_taken DESC NULLS LAST, notification_from DESC NULLS LAST,
                 distribution_status DESC NULLS LAST, product DESC NULLS LAST, product_category DESC NULLS LAST,
                 risk_decision DESC NULLS LAST) = 1
),
compared AS (
    SELECT *, to_json([subject, CAST(notification_date AS VARCHAR), notification_type, notification_category,
                       notification_source, notification_status, action_taken, notification_from,
                       distribution_status, product, product_category, risk_decision]) AS content
    FROM chosen
),
kept AS (
    SELECT * FROM compared QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY reference ORDER BY last_update NULLS FIRST)
)
SELECT reference, last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY reference ORDER BY last_update NULLS FIRST) AS valid_to,
       subject, notification_date, notification_type, notification_category, notification_source,
       notification_status, action_taken, notification_from, distribution_status, product, product_category,
       risk_decision
FROM kept
