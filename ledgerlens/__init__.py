"""Budget-variance and data-quality jobs for messy finance extracts, on Spark.

The package loads delivered CSV lines while setting bad lines aside, profiles
and checks the raw tables, cleans money text, mixed-format dates, missing
values and non-unique keys, and compares actual spend with approved budget by
area, quarter, month and expense type.
"""
