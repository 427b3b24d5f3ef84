"""Churn model training, scoring and inspection, built on `pyspark.ml`."""
