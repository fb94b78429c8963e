SELECT unnest(['parquet', 'orc', 'json']) AS format, * FROM @gold_movies
