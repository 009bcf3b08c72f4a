"""blotter: Spark-native analytics over incident-complaint records.

The package is organised the way a Spark job is: ``sources`` read tables,
``functions`` hold column expressions, ``operators`` are DataFrame -> DataFrame
steps, ``plans`` assemble the named reports from a data folder, and
``streaming`` holds the incremental jobs.
"""

__version__ = "0.1.0"
