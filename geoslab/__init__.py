"""Polygon overlay and land-use change analytics on Spark DataFrames."""
