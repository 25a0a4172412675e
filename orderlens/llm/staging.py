"""Tables written between the steps of a job, in the session's shared folder.

A written table cuts the lineage: if an executor is lost, later steps read the
table again instead of repeating everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.session import work_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """df, written once under the session's checkpoint folder and read back."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
