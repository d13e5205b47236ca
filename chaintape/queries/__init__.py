"""Predefined queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries never modify the dataset. Jobs that write run against new tables, or copies of the
dataset's tables, in the shared scratch directory, and the query reads its result from there.
"""
