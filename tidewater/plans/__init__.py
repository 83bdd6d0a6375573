"""End-to-end jobs: each reads its tables, applies the operators and returns a DataFrame.

Functions named after a job take ``(spark, tables_dir, ...)``; functions that
take DataFrames hold the logic, so streams and tests can reuse it.
"""
