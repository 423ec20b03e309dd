"""Ready-made runs of every job over the footage store's tables.

Each query takes a session and the folder that holds the tables, and returns a DataFrame. One that
writes files or tables also takes an `output_dir`, and resumes when given the same one again. By
default it writes to a new folder in the cluster's shared folder.

Where plain SQL can state a result, a DuckDB statement of it follows the query, and the tests
compare the two.
"""
