"""Milepost: Spark jobs for a road-camera authority.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources``
all I/O. ``plans``, ``streaming`` and ``models`` compose them into jobs that take a SparkSession
and a directory of input tables.
"""

__version__ = "0.1.0"
