"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write tables use a new directory in shared scratch storage, so they never modify their
input. ``sql/`` holds equivalent reference queries that tests compare against.
"""
