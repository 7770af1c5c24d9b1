"""Daily sync, labelling, merging and validation of the listing tables."""
