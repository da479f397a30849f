"""Jobs: each takes a Spark session and a dataset folder and returns a DataFrame.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Jobs that write side outputs put them in a fresh folder
under the session's ``spark.checkpoint.dir``.
"""
