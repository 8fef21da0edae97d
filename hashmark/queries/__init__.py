"""Predefined queries over a folder of Parquet tables. Each takes `(spark, folder)` and returns a DataFrame.

Queries expressible in plain SQL are tested against an independent reference implementation in `sql/<query>.sql`.
"""
