"""Batch jobs, grouped by subject area.

Modules contain DataFrame transformations. Each subject area's `jobs` module runs them on a data
directory, and its `.sql` files provide equivalent reference queries for the tests.
"""
