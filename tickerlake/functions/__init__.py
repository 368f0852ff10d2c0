"""Column-level helpers: JSON inspection, label parsing and date arithmetic.

All helpers return ``pyspark.sql.Column`` expressions built from Spark
built-ins so they stay inside whole-stage code generation.
"""
