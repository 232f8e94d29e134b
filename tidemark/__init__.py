"""tidemark: batch and streaming analytics jobs on Spark DataFrames.

Operators take DataFrames and column names and return DataFrames; the jobs in
``tidemark.plans`` bind them to concrete tables (behaviour logs, ad clicks, the
inventory topic, sensor readings, logins, page logs, a type dictionary).
"""

__version__ = "0.1.0"
