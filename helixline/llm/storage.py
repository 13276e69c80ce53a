"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from helixline.session import work_path

TEXT_ROWS = 1000  # whole texts that travel to a Python worker together
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table under ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on the work that made it, so a lost executor costs only
    the tasks that read it. ``batch_rows`` is the number of rows that Python functions in ``df``
    get at once, for rows too wide for the session's own setting, which stays as it is.
    """
    path, conf = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}"), df.sparkSession.conf
    before = conf.get(_BATCH)
    conf.set(_BATCH, str(batch_rows or before))
    try:
        df.write.parquet(path)
    finally:
        conf.set(_BATCH, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
