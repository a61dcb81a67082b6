"""Named queries over a directory of input tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame; additional
parameters are passed by keyword. Queries that write tables store them under ``out_dir`` if given,
or otherwise in temporary storage that lasts for the lifetime of the application.
"""
