"""Reports on crawl health, data quality and the rental market."""
