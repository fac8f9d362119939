"""Runnable jobs. Each takes (spark, table_dir) and returns a DataFrame."""
