"""chartline: clinical document chronology, coding reports and question answering on Spark.

Every operator is a plain function from DataFrames to a DataFrame built with Spark SQL
expressions, so Catalyst plans it and the work scales with the cluster. Jobs that read a
folder of tables and write their results live in :mod:`chartline.plans`.
"""

__version__ = "0.1.0"
