"""Analysis jobs over the field-survey tables.

Each public job takes ``(spark, data_dir)``, reads the Parquet tables it
needs from ``data_dir`` and returns a DataFrame.
"""
