"""Predefined queries over a folder of crawl tables.

Each query takes a SparkSession and that folder and returns a DataFrame. A query that runs a job
gives it a new scratch folder under ``spark.checkpoint.dir``. To keep a job's output, run it through
``newsloom.plans``, ``newsloom.streaming`` or the command line instead.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the queries that SQL can
express, and the tests compare the two.
"""
