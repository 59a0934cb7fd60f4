"""Whole jobs and reports over a folder of tables.

Each public function takes a SparkSession and the folder that holds the
tables (``observations.parquet``, ``series_archive.parquet`` and so on) and
returns a DataFrame. Jobs that write tables also take an output folder.
"""
