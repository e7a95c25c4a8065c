SELECT reference FROM to_fetch WHERE reference NOT IN (SELECT reference FROM notifications)
