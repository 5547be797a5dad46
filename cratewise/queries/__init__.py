"""Each job exposed as a function that takes a SparkSession and an inbox folder and returns a DataFrame.

These are intended for notebooks, checks and ad hoc analysis. Each query reads from the inbox and persists nothing:
any writes go to a scratch lake that lasts until the application exits. To persist outputs, call ``cratewise.plans``
with your own lake.

Where a result can be expressed in plain SQL, the matching ``*_sql`` module provides a DuckDB reference query, and
the tests compare the two.
"""
