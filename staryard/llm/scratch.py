"""Intermediate tables of multi-step jobs, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staryard.session import new_scratch_dir


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once as Parquet under the session's checkpoint folder and read it back.

    Later steps then start from stored rows: a lost executor costs only the running
    step, and a frame used several times is computed once.
    """
    path = new_scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
