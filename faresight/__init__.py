"""Detect, explain and monitor anomalous taxi trips with Spark.

``functions`` contains column expressions, ``operators`` the DataFrame transformations built from
them, ``sources`` the readers and writers, ``streaming`` the streaming jobs, and ``plans`` the
end-to-end jobs that read input directories and produce results.
"""

__version__ = "0.2.0"
