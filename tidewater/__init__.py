"""Tidewater: lakehouse loads, SCD2 history and data products on stock Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function.  Loads return
the next state of a table and write it to a new location, recorded in a load
log, so a rerun after a stop resumes where the last recorded load ended.
"""

__version__ = "0.1.0"
