"""Business logic as DataFrame transformations, organized by subject area.

In each subject area, ``queries`` applies them to the input tables in a directory, and the ``.sql``
files provide equivalent DuckDB reference queries for the tests.
"""
