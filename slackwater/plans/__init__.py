"""Prebuilt reports and maintenance jobs. Each takes a SparkSession and a directory of raw tables."""
