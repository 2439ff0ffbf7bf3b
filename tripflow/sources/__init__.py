"""Trip data sources and table storage."""
