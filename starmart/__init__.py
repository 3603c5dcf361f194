"""A cricket data warehouse on Apache Spark.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame.
``starmart.catalog`` lists the jobs and ``python -m starmart`` runs them.
"""
