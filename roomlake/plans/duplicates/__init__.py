"""Duplicate advert detection, agency networks and address standardization."""
