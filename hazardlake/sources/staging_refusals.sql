SELECT table_name, reference, reason, batch_id FROM (
    SELECT 'stg_notifications' AS table_name, reference, batch_id,
        CASE WHEN reference IS NULL THEN 'null_reference'
             WHEN length(subject) > 500 THEN 'too_wide:subject'
             WHEN length(notification_date) > 100 THEN 'too_wide:notification_date'
             WHEN length(last_update) > 100 THEN 'too_wide:last_update'
             WHEN length(notification_type) > 255 THEN 'too_wide:notification_type'
             WHEN length(notification_category) > 255 THEN 'too_wide:notification_category'
             WHEN length(notification_source) > 255 THEN 'too_wide:notification_source'
             WHEN length(notification_status) > 255 THEN 'too_wide:notification_status'
             WHEN length(action_taken) > 255 THEN 'too_wide:action_taken'
             WHEN length(notification_from) > 255 THEN 'too_wide:notification_from'
             WHEN length(distribution_status) > 1000 THEN 'too_wide:distribution_status'
             WHEN length(product) > 255 THEN 'too_wide:product'
             WHEN length(product_category) > 255 THEN 'too_wide:product_category'
             WHEN length(risk_decision) > 255 THEN 'too_wide:risk_decision'
             WHEN length(reference) > 100 THEN 'too_wide:reference' END AS reason
    FROM stg_notifications
    UNION ALL
    SELECT 'stg_hazards', reference, batch_id,
        CASE WHEN reference IS NULL THEN 'null_reference'
             WHEN length(substance_hazard) > 255 THEN 'too_wide:substance_hazard'
             WHEN length(category) > 255 THEN 'too_wide:category'
             WHEN length(analytical_result) > 255 THEN 'too_wide:analytical_result'
             WHEN length(units) > 255 THEN 'too_wide:units'
             WHEN length(sampling_date) > 10 THEN 'too_wide:sampling_date'
             WHEN length(reference) > 100 THEN 'too_wide:reference' END
    FROM stg_hazards
    UNION ALL
    SELECT 'stg_countries', reference, batch_id,
        CASE WHEN reference IS NULL THEN 'null_reference'
             WHEN length(country) > 255 THEN 'too_wide:country'
             WHEN length(reference) > 255 THEN 'too_wide:reference' END
    FROM stg_countries
) t WHERE reason IS NOT NULL
