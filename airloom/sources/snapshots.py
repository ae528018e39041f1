"""Snapshot-based Parquet tables that stay readable during updates.

Overwriting a Parquet folder deletes the old files before the new ones exist, and a job cannot
overwrite its own input. An update therefore writes its rows to a new folder and then commits a
manifest of the folders that make up the table. A job that fails before the commit leaves the
previous snapshot intact.
"""

from collections.abc import Callable, Collection, Iterable
from itertools import chain
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from airloom.functions.clock import to_calendar_date
from airloom.functions.numeric import ColumnOrName
from airloom.sources import files
from airloom.sources.tables import conform_to_schema, read_folders, write_parquet

Period = Literal["year", "month", "day"]

# Partition for rows with a null time. It sorts after every dated partition.
UNDATED_PARTITION = "undated"

# Number of station hash buckets per period in the archive and the featured table.
STATION_BUCKETS = 8

# A partition's folders are compacted once there are this many at the same compaction level.
FOLDERS_PER_MERGE = 16

_PARTITION_COLUMN = "part"
_WHOLE_TABLE_PARTITION = "all"


def period_partition_name(time_col: ColumnOrName, period: Period) -> Column:
    """Return a partition name such as ``2024``, ``2024-02`` or ``2024-02-29``."""
    prefix_length = {"year": 4, "month": 7, "day": 10}[period]
    return coalesce(
        substring(to_calendar_date(time_col).cast("string"), 1, prefix_length),
        lit(UNDATED_PARTITION),
    )


def is_snapshot_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains a :class:`SnapshotTable` rather than plain files."""
    return files.is_folder(spark, path) and files.is_folder(spark, f"{path}/snapshots")


class SnapshotTable:
    """A single-writer table, optionally partitioned by the calendar period of one column.

    ``partition_by`` is that column and period, such as ``("obsdate", "month")``. With multiple
    ``buckets``, each period is subpartitioned by a hash of ``stationid``, as in ``2024-02.7``.
    Both apply only on the first write; an existing table keeps its layout. Updates rewrite only
    the affected partitions and never delete files: see :meth:`superseded_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared: StructType,
        partition_by: tuple[str, Period] | None = None,
        buckets: int = 1,
    ):
        if not files.contains_only(spark, path, "data", "snapshots", "_reports"):
            raise ValueError(
                f"{path} holds other files; a snapshot table needs its own folder"
            )
        self.spark = spark
        self.path = path
        self.schema = declared
        self._journal = files.Journal(spark, f"{path}/snapshots")
        self._partition_by = self._journal.latest().get("partition_by", partition_by)
        self._buckets = (
            self._journal.latest().get("buckets", 1) if self.exists() else buckets
        )

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot, even an empty one."""
        return bool(self._journal.latest())

    def partitions(self) -> list[str]:
        """Return the stored partition names in chronological order."""
        return sorted(self._folders())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the partition names for ``rows``. The date range bounds the result size."""
        if self._partition_by is None:
            return [_WHOLE_TABLE_PARTITION]
        names_df = rows.select(self._partition()).distinct()
        return sorted(name for (name,) in names_df.collect())

    def partitions_of_period(self, period: str) -> list[str]:
        """Return the stored partitions for one period, such as ``2024``."""
        if self._partition_by is None:
            raise ValueError(f"{self.path} is not stored by period")
        return [name for name in self.partitions() if name.partition(".")[0] == period]

    def partitions_of_stations(self, rows: DataFrame) -> list[str]:
        """Return stored partitions, of any period, that may contain the stations in ``rows``."""
        bucket_ids = {
            bucket_id
            for (bucket_id,) in rows.select(self._bucket()).distinct().collect()
        }
        return [
            name
            for name in self.partitions()
            if (name.partition(".")[2] or None) in bucket_ids
        ]

    def partitions_since(self, rows: DataFrame, time_col: Column) -> list[str]:
        """Return stored partitions from the earliest ``time_col`` onward, including undated."""
        _, period = self._partition_by
        (start_period,) = rows.agg(
            when(count(time_col) > 0, period_partition_name(F.min(time_col), period))
        ).first()
        return [
            name
            for name in self.partitions()
            if start_period is not None and name >= start_period
        ]

    def bucket_number(self) -> Column:
        """Return the zero-based hash bucket of ``stationid``."""
        return pmod(xxhash64("stationid"), self._buckets)

    def grouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` if needed so that each task writes to only a few table partitions."""
        if self._partition_by is None or (
            self._partition_by[1] == "year" and self._buckets <= 1
        ):
            return rows
        # With many partitions, every task would write a small file to each. Rebalancing gives
        # a small partition one file and still spreads a large one over many tasks.
        keyed_df = rows.withColumn(_PARTITION_COLUMN, self._partition())
        return keyed_df.hint("rebalance", _PARTITION_COLUMN).drop(_PARTITION_COLUMN)

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this streaming micro-batch has already been committed."""
        last_batch_id = self._journal.latest().get("batch_id")
        return None not in (batch_id, last_batch_id) and batch_id <= last_batch_id

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read some or all partitions of the current snapshot, isolated from later updates."""
        return self._read_folders(
            folder
            for name, folders in self._folders().items()
            if partitions is None or name in partitions
            for folder in folders
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> int:
        """Append rows unless their micro-batch is already committed; return the number written."""
        return 0 if self.has_batch(batch_id) else self.replace(rows, (), batch_id)

    def compact(self, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Compact accumulated folders using ``combine`` and return the number of rows written.

        Only folders at the same compaction level are merged, so the number of times a row is
        rewritten grows logarithmically with the number of appends.
        """
        row_count = 0
        for level in range(
            max(map(_level, chain(*self._folders().values())), default=0) + 1
        ):
            to_compact, retained_folders = [], self._folders()
            for name, folders in retained_folders.items():
                candidates = [folder for folder in folders if _level(folder) == level]
                if len(candidates) >= FOLDERS_PER_MERGE:
                    to_compact += candidates
                    retained_folders[name] = [
                        folder for folder in folders if folder not in candidates
                    ]
            if to_compact:
                row_count += self._publish(
                    combine(self._read_folders(to_compact)),
                    retained_folders,
                    level=level + 1,
                )
        return row_count

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: int | None = None,
        is_grouped: bool = False,
    ) -> int:
        """Overwrite some or all partitions with ``rows`` and return the number of rows written.

        Set ``is_grouped`` to skip :meth:`grouped` and write the rows without rebalancing.
        """
        retained_folders = {
            name: folders
            for name, folders in self._folders().items()
            if partitions is not None and name not in partitions
        }
        return self._publish(rows, retained_folders, batch_id, is_grouped=is_grouped)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        is_grouped: bool = False,
    ) -> list[str]:
        """Rewrite the affected partitions as ``combine(existing, changes)``; return their names.

        An already committed micro-batch is skipped. For ``is_grouped``, see
        :meth:`replace`.
        """
        affected_partitions = self.partitions_of(changes)
        if affected_partitions and not self.has_batch(batch_id):
            self.replace(
                combine(self.read(affected_partitions), changes),
                affected_partitions,
                batch_id,
                is_grouped,
            )
        return affected_partitions

    def superseded_folders(self) -> list[str]:
        """Return data folders absent from the current snapshot, for a retention job to delete."""
        referenced = {
            folder.split("/")[1]
            for folders in self._folders().values()
            for folder in folders
        }
        data_folders = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in data_folders
            if name not in referenced
        ]

    def _folders(self) -> dict[str, list[str]]:
        return self._journal.latest().get("folders", {})

    def _read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return read_folders(self.spark, paths, self.schema, recursiveFileLookup=True)

    def _bucket(self) -> Column:
        return (self.bucket_number() if self._buckets > 1 else lit(None)).cast("string")

    def _partition(self) -> Column:
        return concat_ws(
            ".", period_partition_name(*self._partition_by), self._bucket()
        )

    def _publish(
        self,
        rows: DataFrame,
        kept: dict[str, list[str]],
        batch_id: int | None = None,
        level: int = 0,
        is_grouped: bool = False,
    ) -> int:
        rows = conform_to_schema(rows, self.schema)
        rows = rows if is_grouped else self.grouped(rows)
        row_count, new_folders = self._write(rows, f"data/{level}-{uuid4().hex}")
        for name, folder in new_folders.items():
            kept.setdefault(name, []).append(folder)
        manifest = {
            "partition_by": self._partition_by,
            "buckets": self._buckets,
            "folders": kept,
        }
        batch_metadata = {} if batch_id is None else {"batch_id": batch_id}
        self._journal.add(self._journal.latest() | manifest | batch_metadata)
        return row_count

    def _write(self, rows: DataFrame, folder: str) -> tuple[int, dict[str, str]]:
        target_path = f"{self.path}/{folder}"
        if self._partition_by is None:
            return write_parquet(rows, target_path), {_WHOLE_TABLE_PARTITION: folder}
        keyed_df = rows.withColumn(_PARTITION_COLUMN, self._partition())
        row_count = write_parquet(keyed_df, target_path, [_PARTITION_COLUMN])
        prefix = f"{_PARTITION_COLUMN}="
        return row_count, {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in files.list_names(self.spark, target_path)
            if name.startswith(prefix)
        }


def _level(folder: str) -> int:
    """Return a data folder's compaction level: how many times its rows have been compacted."""
    return int(folder.split("/")[1].rpartition("-")[0] or 0)
