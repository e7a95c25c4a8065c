SELECT notification_from,
       CASE WHEN strpos(notification_from, '(') >= 2
            THEN left(notification_from, strpos(notification_from, '(') - 2) END AS reported_by,
       count(*) AS notifications
FROM notifications GROUP BY notification_from
