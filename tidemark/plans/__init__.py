"""Jobs bound to concrete tables. Each job takes ``(spark, base_dir)`` where
``base_dir`` holds one ``<table>.parquet`` per input, and returns a DataFrame."""
