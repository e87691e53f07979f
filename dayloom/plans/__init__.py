"""End-to-end jobs. Each takes ``(spark, root)``, where ``root`` is a folder holding
one Parquet dataset per table (``<root>/<table>.parquet``), and returns a DataFrame."""
