"""File sinks: the tab-separated export and the sorted bulk load of cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixline.operators.cells import sort_cells


def export_text(lines: DataFrame, path: str, files: int = 8) -> None:
    """Replace ``path`` with ``files`` text files of ``line``, each sorted by row key.

    Rows are hashed to files by row key, so a key's line lands in exactly one file; there is
    no order across files. The hash is an explicit expression: input already partitioned by
    row key would otherwise let Spark drop the repartition and merge small partitions, and
    write fewer files.
    """
    (
        lines.repartition(files, F.xxhash64("rowkey"))
        .sortWithinPartitions("rowkey")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )


def bulk_load(cells: DataFrame, table_path: str, batch: str, files: int | None = None) -> str:
    """Add cells to the table as one new batch of files sorted into disjoint key ranges.

    The files become visible only when Spark commits the whole job, so a failed run adds
    nothing. Without ``files`` the size of the data sets their number. Returns the batch's folder.
    """
    target = f"{table_path.rstrip('/')}/batch_id={batch}"
    sort_cells(cells, files).write.mode("overwrite").parquet(target)
    return target
