"""Public transport punctuality analytics on Apache Spark.

``sources`` handles I/O, ``functions`` provides column expressions, ``operators`` and ``models``
implement DataFrame transformations, ``jobs`` and ``streaming`` maintain persisted tables, and
``plans`` composes them into named queries over a directory of input tables.
"""

__version__ = "0.1.0"
