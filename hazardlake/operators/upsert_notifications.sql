SELECT n.* FROM notifications n WHERE n.reference NOT IN (SELECT reference FROM latest)
UNION ALL
SELECT reference, subject, notification_date, last_update, notification_type, notification_category,
       notification_source, notification_status, action_taken, notification_from,
       distribution_status, product, product_category, risk_decision
FROM latest
