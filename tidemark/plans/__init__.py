"""Prebuilt jobs that apply the library to the tables of a lead database.

Each job takes a SparkSession and the directory containing the database extracts, and returns a DataFrame.
Jobs that write output use a new directory under ``spark.checkpoint.dir``. Where a job can be expressed in SQL,
an accompanying ``*_SQL`` constant defines its expected result in DuckDB's dialect; the tests compare the two.
"""
