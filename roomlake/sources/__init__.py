"""Readers and writers: input tables, published tables, CSV files and JDBC."""
