-- Staged notifications typed for the merge: short references and invalid
-- dates refused, blank dates null; and the latest version per reference.
WITH typed AS (
    SELECT *,
        CASE WHEN trim(notification_date, E' \t\n\r\x0b\x0c') = '' OR notification_date IS NULL THEN NULL
             WHEN regexp_matches(notification_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN CAST(try_strptime(notification_date, '%d/%m/%Y') AS DATE) END AS nd,
        CASE WHEN trim(last_update, E' \t\n\r\x0b\x0c') = '' OR last_update IS NULL THEN NULL
             WHEN regexp_matches(last_update, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
             THEN CAST(try_strptime(last_update, '%d/%m/%Y') AS DATE) END AS lu,
        (trim(notification_date, E' \t\n\r\x0b\x0c') <> '' AND notification_date IS NOT NULL
         AND (NOT regexp_matches(notification_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              OR try_strptime(notification_date, '%d/%m/%Y') IS NULL)) AS nd_bad,
        (trim(last_update, E' \t\n\r\x0b\x0c') <> '' AND last_update IS NOT NULL
         AND (NOT regexp_matches(last_update, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              OR try_strptime(last_update, '%d/%m/%Y') IS NULL)) AS lu_bad
    FROM stg_notifications
    WHERE length(rtrim(reference, ' ')) > 1
),
latest AS (
    SELECT reference, subject, nd AS notification_date, lu AS last_update, notification_type,
           notification_category, notification_source, notification_status, action_taken,
           notification_from, distribution_status, product, product_category, risk_decision, batch_id
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY reference
            ORDER BY lu DESC NULLS LAST, batch_id DESC, subject DESC, nd DESC NULLS LAST,
                     notification_type DESC, notification_category DESC, notification_source DESC,
                     notification_status DESC, action_taken DESC, notification_from DESC,
                     distribution_status DESC, product DESC, product_category DESC, risk_decision DESC
        ) AS rn
        FROM typed WHERE NOT nd_bad AND NOT lu_bad
    ) t WHERE rn = 1
)
