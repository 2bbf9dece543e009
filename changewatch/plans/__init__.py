"""Batch jobs: read the input tables under ``source``, apply operators, return the result.

Jobs that persist output take a ``target`` folder, write named tables under it and return the data read
back. Each ``*_sql`` module defines the expected results of its sibling module in DuckDB SQL, for the tests.
"""
