"""Helpers for iterative jobs: cutting lineage between rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starboard.session import work_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and drop its lineage.

    Iterative jobs call this every few rounds so that plans stay short and a
    lost executor recomputes from the checkpoint, not from the first round.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
