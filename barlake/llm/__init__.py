"""Operators that turn raw documents and web pages into training data.

Each module holds one operator and, where the operator is run over a folder
of Parquet tables, a thin function of ``(spark, folder)``. Work on texts is
done on whole Arrow columns with numpy inside Spark tasks; grouping, joining
and sorting are left to Spark.
"""
