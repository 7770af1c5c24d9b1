"""Listing history derived from platform B's daily snapshot archive."""
