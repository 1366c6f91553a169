"""Named jobs: each reads the tables it needs from a folder of Parquet tables
(`<data_dir>/<table>.parquet`) and returns the job's result DataFrame.

Jobs have the signature `(spark, data_dir, **parameters)`.
"""
