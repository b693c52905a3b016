"""civitas: public-service administration data on Spark.

The data model lives in ``civitas.catalog``; ``civitas.jobs`` holds one job per
report or check, each taking ``(spark, tables_dir)`` and returning a DataFrame.
"""
