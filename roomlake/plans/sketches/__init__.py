"""Approximate aggregations over the full archive using bounded-size sketches."""
