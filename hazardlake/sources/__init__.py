"""Reading tables, the versioned table store, and extraction from fetched
listing pages and XML documents."""
