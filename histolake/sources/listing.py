"""Distributed, breadth-first file listing for folder trees of any size."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from histolake.operators.frames import create_local_df, stored
from histolake.sources import storage

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
    }
)
_FOLDERS_PER_TASK = 1_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files under a fully qualified folder, including hidden and empty files.

    Returns (path, size_bytes, modified_at), with paths relative to the folder and times in UTC.
    """

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = storage.resolve_arrow_path(folder)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                (
                    (f"{parent}{info.base_name}/", True, None, None)
                    if info.type == pyarrow.fs.FileType.Directory
                    else (
                        parent + info.base_name,
                        False,
                        info.size,
                        info.mtime_ns // 1_000,
                    )
                )
                for info in file_system.get_file_info(
                    pyarrow.fs.FileSelector(f"{root}/{parent}")
                )
                if info.type
                in (pyarrow.fs.FileType.Directory, pyarrow.fs.FileType.File)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_ENTRY_SCHEMA))
            )

    schema = (
        "path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
    )
    level_dfs = []
    folders_df = create_local_df(spark, [("",)], "path string")
    folder_count = 1
    while folder_count:
        num_partitions = max(
            min(folder_count, spark.sparkContext.defaultParallelism),
            folder_count // _FOLDERS_PER_TASK,
        )
        level_dfs.append(
            stored(
                folders_df.repartition(num_partitions).mapInArrow(list_children, schema)
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("path")
        folder_count = folders_df.count()
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder").drop("is_folder")
