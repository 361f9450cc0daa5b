"""Wreckoner: road accident severity analysis on Apache Spark.

``wreckoner.jobs`` contains the runnable jobs, each taking a SparkSession and an input directory.
``wreckoner.operators`` and ``wreckoner.streaming`` provide the DataFrame transformations they use.
"""

__version__ = "0.1.0"
