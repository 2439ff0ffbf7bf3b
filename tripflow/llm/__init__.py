"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

Operators take and return DataFrames. Operators that add columns overwrite any existing column of the same
name. Intermediate tables are written to the cluster's shared directory, so losing an executor only reruns its
own tasks. `queries` binds each operator to a directory of tables.
"""
