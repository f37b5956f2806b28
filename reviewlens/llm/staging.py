"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.session import run_folder


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new shared folder and read it back.

    Cuts the lineage: what follows survives lost executors without computing
    ``df`` again, and may scan it more than once.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
