"""Jobs that parse pages and payloads from the crawlers' fetch log into tables."""
