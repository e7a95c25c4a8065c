-- References that a merge adds, then the changed values of each column.
SELECT reference, 'added' AS change, 'reference' AS column_name,
       CAST(NULL AS VARCHAR) AS old_value, reference AS new_value
FROM latest WHERE reference NOT IN (SELECT reference FROM notifications)
UNION ALL
SELECT reference, 'updated', 'subject', CAST(n.subject AS VARCHAR), CAST(l.subject AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.subject IS DISTINCT FROM l.subject
UNION ALL
SELECT reference, 'updated', 'notification_date', CAST(n.notification_date AS VARCHAR), CAST(l.notification_date AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.notification_date IS DISTINCT FROM l.notification_date
UNION ALL
SELECT reference, 'updated', 'last_update', CAST(n.last_update AS VARCHAR), CAST(l.last_update AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.last_update IS DISTINCT FROM l.last_update
UNION ALL
SELECT reference, 'updated', 'notification_type', CAST(n.notification_type AS VARCHAR), CAST(l.notification_type AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.notification_type IS DISTINCT FROM l.notification_type
UNION ALL
SELECT reference, 'updated', 'notification_category', CAST(n.notification_category AS VARCHAR), CAST(l.notification_category AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.notification_category IS DISTINCT FROM l.notification_category
UNION ALL
SELECT reference, 'updated', 'notification_source', CAST(n.notification_source AS VARCHAR), CAST(l.notification_source AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.notification_source IS DISTINCT FROM l.notification_source
UNION ALL
SELECT reference, 'updated', 'notification_status', CAST(n.notification_status AS VARCHAR), CAST(l.notification_status AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.notification_status IS DISTINCT FROM l.notification_status
UNION ALL
SELECT reference, 'updated', 'action_taken', CAST(n.action_taken AS VARCHAR), CAST(l.action_taken AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.action_taken IS DISTINCT FROM l.action_taken
UNION ALL
SELECT reference, 'updated', 'notification_from', CAST(n.notification_from AS VARCHAR), CAST(l.notification_from AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.notification_from IS DISTINCT FROM l.notification_from
UNION ALL
SELECT reference, 'updated', 'distribution_status', CAST(n.distribution_status AS VARCHAR), CAST(l.distribution_status AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.distribution_status IS DISTINCT FROM l.distribution_status
UNION ALL
SELECT reference, 'updated', 'product', CAST(n.product AS VARCHAR), CAST(l.product AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.product IS DISTINCT FROM l.product
UNION ALL
SELECT reference, 'updated', 'product_category', CAST(n.product_category AS VARCHAR), CAST(l.product_category AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.product_category IS DISTINCT FROM l.product_category
UNION ALL
SELECT reference, 'updated', 'risk_decision', CAST(n.risk_decision AS VARCHAR), CAST(l.risk_decision AS VARCHAR)
FROM latest l JOIN notifications n USING (reference) WHERE n.risk_decision IS DISTINCT FROM l.risk_decision
