"""Common queries and maintenance tasks, one for each SQL construct used by the standard jobs.

Recipes run like any other job and are intentionally short. They show how to port each part of a
SQL query to PySpark so that it scales and preserves SQL semantics.
"""
