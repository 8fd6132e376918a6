"""Jobs that transform link lists and stored pages into tables and track crawl progress."""
