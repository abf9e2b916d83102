"""Jobs and reports, with one package per subject area.

Each package has modules of functions over DataFrames and tables, a `queries` module that runs them on a
dataset directory, and a `sql` module with equivalent DuckDB reference queries for the tests.
"""
