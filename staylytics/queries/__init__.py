"""Built-in queries. Each takes a SparkSession and a directory of exports and returns a DataFrame.

A query that runs a job does so in a new warehouse under the shared checkpoint directory, so it never
modifies its input or a live warehouse. Most have an equivalent in plain SQL under `sql/`.
"""
