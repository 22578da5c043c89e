"""Statistical models for rents, floor sizes and locations."""
