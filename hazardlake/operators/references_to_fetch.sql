SELECT reference FROM to_fetch
