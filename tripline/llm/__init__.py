"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
stored tables.  Rows travel as Spark partitions, Python runs only inside
tasks, and intermediate tables go to the folder that the cluster names in
``spark.checkpoint.dir``.
"""
