"""Data lake jobs and queries, organised by dataset.

A job takes a ``Lake``, writes its outputs there and returns its run summary. A query takes a
SparkSession and a directory of input tables and returns a DataFrame. If a query depends on a job's
outputs, it runs the job in a temporary lake.
"""
