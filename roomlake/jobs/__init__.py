"""Batch jobs. Each takes a ``Warehouse``, publishes its tables and returns its main output.

Jobs are idempotent: rerunning a date or restarting after a failure produces the same result.
"""
