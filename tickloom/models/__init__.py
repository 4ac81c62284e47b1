"""Spark MLlib models trained on price history."""
