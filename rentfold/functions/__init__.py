"""Column expressions for numbers, addresses, dates, pages, distances and geocoder responses."""
