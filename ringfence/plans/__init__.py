"""The call centre's batch jobs and reports, with one package per business domain.

Each package's modules take DataFrames, or the `Tables` that hold them, with dates and limits as
arguments. Its `queries` module runs each job on a data directory with the default settings, and its
`sql` directory contains the equivalent SQL queries.
"""
