"""Cleaned listings and dashboard source tables."""
