"""Intermediate results that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mentionflow.session import new_work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared checkpoint folder and read it from there.

    Later steps then neither repeat its work nor depend on executors that may be lost.
    The files stay until the owner of the checkpoint folder clears it, as a returned
    frame may read them at any time.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
