"""The earthquake catalog, with location and sequence analyses."""
