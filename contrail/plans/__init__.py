"""Named jobs over a folder of review tables. Each takes ``(spark, base)``, where ``base``
holds the topic dumps and lookup tables as ``<name>.parquet``, and returns a DataFrame."""
