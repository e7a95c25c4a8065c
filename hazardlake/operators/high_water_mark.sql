SELECT max(notification_date) AS high_water_mark FROM notifications
