"""Named queries: each function takes ``(spark, root)``, where ``root`` is a
folder of Parquet tables, and returns a DataFrame."""
