"""End-to-end jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the input tables (one
``<name>.parquet`` per table) plus its own parameters, composes the operators and
returns a DataFrame.  Jobs that store data also take the folder to store it in.
"""
