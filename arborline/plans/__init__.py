"""Spark jobs, organised by domain.

Each module has up to three layers:

* transformations, which take DataFrames and return a DataFrame;
* jobs, which also write to a caller-specified output folder;
* queries, ``(spark, data_dir) -> DataFrame``, which run on a folder of Parquet tables and write any job
  output to a new folder under ``spark.checkpoint.dir``.

A ``.sql`` file next to a module is a brute-force reference implementation; see :mod:`arborline.definitions`.
"""
