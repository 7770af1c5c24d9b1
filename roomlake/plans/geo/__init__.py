"""Geospatial analysis of listings: nearby facilities, comparables, map tiles and hotspots."""
