"""Recommendation scoring and visitor search analysis."""
