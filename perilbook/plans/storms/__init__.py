"""Storm events: cleaning, data quality, edition history and impact."""
