-- GDP rows read as numbers; shared by the cross-dataset queries.
WITH gdp_rows AS (
    SELECT country_name AS country,
           CASE WHEN regexp_matches(trim(CAST(year AS VARCHAR), E' \t\n\r'), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(CAST(year AS VARCHAR), E' \t\n\r') AS INTEGER) END AS year,
           CASE WHEN regexp_matches(trim(CAST(value AS VARCHAR), E' \t\n\r'),
                                    '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(CAST(value AS VARCHAR), E' \t\n\r') AS DOUBLE) END AS value
    FROM gdp
),
reporters AS (
    SELECT reference,
           CASE WHEN strpos(notification_from, '(') >= 2
                THEN left(notification_from, strpos(notification_from, '(') - 2) END AS country,
           CAST(year(notification_date) AS INTEGER) AS year
    FROM notifications
)
