"""Weather alert catalog, coverage, update chains and verification against reported storms."""
