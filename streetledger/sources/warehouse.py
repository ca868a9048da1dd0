"""Warehouse tables with atomic writes.

Large tables are partitioned by month, so a change rewrites only the affected partitions. Tables with many
small changes use merge-on-read instead: changes are appended, then merged when the table is read.
"""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from streetledger.functions.dates import month_start
from streetledger.schemas import Schema, to_ddl
from streetledger.sources.files import Folder
from streetledger.sources.scratch import scratch_path
from streetledger.sources.snapshots import Snapshots, write_of

_MONTH_PARTITION_COLUMN = "month"

# Each month of an unsorted table is hashed into this many buckets, which Spark splits or coalesces by size.
_BUCKETS_PER_MONTH = 16

# Compaction never rewrites more than the maximum. Small writes are eligible regardless of their relative sizes.
_MAX_COMPACTION_BYTES = 2**30
_SMALL_WRITE_BYTES = 2**16

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """A table's storage layout: partitioned by the month of column ``month_of`` and sorted by ``order``.

    ``is_small`` stores an inherently small table as one file. ``fold`` is the merge-on-read function, which combines
    rows from several writes into the equivalent of a single write.
    """

    name: str
    schema: Schema
    month_of: str | None = None
    order: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    is_small: bool = False
    fold: Transform | None = None


def _parse_partition_month(part: str) -> date:
    return date.fromisoformat(part.rpartition("=")[2])


def get_distinct_months(df: DataFrame, column: str = "created_date") -> set[date]:
    """Return the first day of each month that occurs in a date or timestamp column."""
    return {row[0] for row in df.select(month_start(column)).distinct().collect()}


class Table:
    """A warehouse table. Reads as empty until the first write.

    Writers can pass commit metadata as ``notes``. It is committed atomically with the data, so after a
    crash it reliably shows whether a change was applied.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.layout = spec
        self._snapshots = Snapshots(spark, path)

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return self._snapshots.current().number > 0

    def note(self, key: str, default: Any = None) -> Any:
        """Return a value from the latest commit's metadata."""
        return self._snapshots.current().notes.get(key, default)

    def months(self) -> set[date]:
        """Return the first day of each month that contains rows."""
        return set(map(_parse_partition_month, self._parts()))

    def paths(self) -> list[str]:
        """Return the table's current data folders, for external readers."""
        return self._snapshots.paths(self._parts())

    def read(
        self, months: Collection[date] | None = None, narrow: Transform | None = None
    ) -> DataFrame:
        """Read the table, optionally pruning partitions to the given months.

        ``narrow`` filters the scanned rows before merge-on-read.
        """
        return self._folded(self._parts(), months, narrow)

    def read_added(self) -> DataFrame:
        """Read the rows added by the latest write."""
        return self._scan(self._snapshots.current().added)

    def replace(self, df: DataFrame, **notes: Any) -> "Table":
        """Overwrite the entire table."""
        return self._write(self._arrange(df), lambda part: False, notes)

    def append(self, df: DataFrame, **notes: Any) -> "Table":
        """Append rows to the table."""
        return self._write(self._arrange(df), lambda part: True, notes)

    def replace_months(
        self, months: Collection[date], df: DataFrame, **notes: Any
    ) -> "Table":
        """Drop the given month partitions and append the rows, leaving the files of other partitions untouched."""
        return self.copy_months(months, self._arrange(df), **notes)

    def copy_months(
        self, months: Collection[date], df: DataFrame, **notes: Any
    ) -> "Table":
        """Like ``replace_months`` without a shuffle, for rows read directly from a table with the same layout."""
        return self._write(
            df, lambda part: _parse_partition_month(part) not in months, notes
        )

    def compact(self, most_writes: int) -> "Table":
        """Compact the latest writes into one once more than ``most_writes`` of similar size have accumulated.

        This limits write amplification: a row is rewritten only when its write at least doubles, and large writes are skipped.
        """
        snapshot = self._snapshots.current()
        latest_writes = snapshot.writes[-most_writes - 1 :]
        if len(latest_writes) <= most_writes:
            return self
        *other_sizes, max_size = sorted(map(self._snapshots.size_of, latest_writes))
        if (
            max_size > max(sum(other_sizes), _SMALL_WRITE_BYTES)
            or max_size + sum(other_sizes) > _MAX_COMPACTION_BYTES
        ):
            return self
        merged_df = self._folded(
            [part for part in snapshot.parts if write_of(part) in latest_writes]
        )
        return self._write(
            self._arrange(merged_df),
            lambda part: write_of(part) not in latest_writes,
            snapshot.notes,
        )

    def months_changed_in(self, source: "Table") -> set[date]:
        """Return the source months that changed since this table last synced with it."""
        synced_parts = self.note("followed")
        if synced_parts is None:
            return self.months() | source.months()
        return set(
            map(_parse_partition_month, set(synced_parts) ^ set(source._parts()))
        )

    def follow(
        self,
        source: "Table",
        transform: Transform | None = None,
        full_refresh: bool = False,
        **notes: Any,
    ) -> "Table":
        """Sync a source's changed month partitions, applying ``transform`` or else copying columns by position.

        ``full_refresh`` treats all months as changed.
        """
        notes["followed"] = source._parts()
        changed_months = (
            self.months() | source.months()
            if full_refresh
            else self.months_changed_in(source)
        )
        if transform:
            return self.replace_months(
                changed_months, transform(source.read(changed_months)), **notes
            )
        return self.copy_months(
            changed_months,
            source.read(changed_months).toDF(*self.layout.schema),
            **notes,
        )

    def _parts(self) -> list[str]:
        return self._snapshots.current().parts

    def _folded(
        self,
        parts: list[str],
        months: Collection[date] | None = None,
        narrow: Transform | None = None,
    ) -> DataFrame:
        df = self._scan(parts, months)
        merge = self.layout.fold
        df = narrow(df) if narrow else df
        df = merge(df) if merge and len(set(map(write_of, parts))) > 1 else df
        return df.select(*self.layout.schema) if merge or narrow else df

    def _scan(
        self, parts: Iterable[str], months: Collection[date] | None = None
    ) -> DataFrame:
        spec = self.layout
        paths = self._snapshots.paths(
            part
            for part in parts
            if months is None or _parse_partition_month(part) in months
        )
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in spec.schema.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        return self.spark.read.load(
            paths, spec.file_format, to_ddl(spec.schema), **spec.options
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition rows so that output files are few, evenly sized and ordered."""
        spec = self.layout
        df = df.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in spec.schema.items())
        )
        # The salt splits a skewed day or month. It excludes doubles, as a sum can differ when a task is retried.
        salt = xxhash64(
            *(name for name, dtype in spec.schema.items() if dtype != "double")
        )
        if spec.is_small:
            return df.coalesce(1)
        if spec.order:
            return df.repartitionByRange(*spec.order, salt)
        if spec.month_of:
            bucket = F.hash(
                month_start(spec.month_of), pmod(salt, lit(_BUCKETS_PER_MONTH))
            )
            return df.withColumn("lane", bucket).hint("rebalance", "lane").drop("lane")
        return df

    def _write(
        self, df: DataFrame, should_retain: Callable[[str], bool], notes: dict[str, Any]
    ) -> "Table":
        spec = self.layout
        partition_cols = [_MONTH_PARTITION_COLUMN] if spec.month_of else []
        if partition_cols:
            df = df.withColumn(_MONTH_PARTITION_COLUMN, month_start(spec.month_of))
        if spec.order:
            df = df.sortWithinPartitions(*partition_cols, *spec.order)
        writer = (
            df.write.format(spec.file_format)
            .mode("append")
            .partitionBy(partition_cols)
            .options(**spec.options)
        )
        self._snapshots.publish(
            writer.save, should_retain, partitioned=bool(partition_cols), notes=notes
        )
        return self


class Warehouse:
    """A folder of tables. Defaults to a scratch folder that lasts until the application ends."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or scratch_path(spark)).rstrip("/")
        self._tables: dict[str, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        table = self._tables.get(spec.name)
        if table is None or table.layout != spec:
            table = self._tables[spec.name] = Table(
                self.spark, f"{self.path}/{spec.name}", spec
            )
        return table

    def snapshots(self, name: str) -> Snapshots:
        """Return the snapshot log of a table or saved model, regardless of its content."""
        return Snapshots(self.spark, f"{self.path}/{name}")

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted folders from earlier runs. Call only while no job is running."""
        names = Folder(self.spark, self.path).names_in("")
        return [path for name in names for path in self.snapshots(name).unused_paths()]
