"""Business rules as DataFrame transformations, with one package per domain.

Each package's ``queries`` module applies its rules to the input tables in a data directory. The
adjacent ``.sql`` files are plain SQL reference implementations that the tests compare against.
"""
