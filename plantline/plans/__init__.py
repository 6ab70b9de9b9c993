"""Runnable jobs: each takes a SparkSession and the input table folder."""
