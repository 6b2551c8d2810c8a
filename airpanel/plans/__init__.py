"""Named queries and jobs: each takes a SparkSession and the folder of input tables.

These are the entry points a scheduler or notebook calls. They read the raw
tables, compose the operators, and return a DataFrame; jobs also write their
outputs below the session's checkpoint folder or a given path.
"""
