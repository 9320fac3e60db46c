"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place leaves partial output if the job fails. Each write therefore goes
to a new folder and becomes visible only when a small, numbered JSON manifest lists the folders that now
make up the table. The manifest also stores the job's state, so data and progress are committed together.
Files are never overwritten or deleted, and each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from tillhouse.operators.merging import filter_by_keys
from tillhouse.operators.rows import create_literal_df
from tillhouse.storage.files import HadoopFiles

# ISO strings are accepted to support years outside Python's date range. None means a null date.
Day = date | str | None
State = Mapping[str, Any]

_VERSION_COLUMN = "_version"
_TOMBSTONE_COLUMN = "_removed"
_MONTH_COLUMN = "_month"
_UNDATED_LABEL = "undated"

RESERVED_COLUMNS = (_VERSION_COLUMN, _TOMBSTONE_COLUMN, _MONTH_COLUMN)

# Maximum number of upsert parts per table. At the limit they are compacted together, or into the base part once
# their row count reaches the given fraction of it.
_COMPACTION_UPSERT_THRESHOLD = 7
_COMPACTION_RATIO_THRESHOLD = 0.25


class TableNotFoundError(LookupError):
    """A table was read before anything was written to it."""


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table.

    Files are sorted by `sort_by` to enable data skipping with Parquet statistics. A table with a `day_column` is
    partitioned by month, and individual days can be read or replaced. Set `scattered` when the input is not
    clustered by day: it is then rebalanced before writing, so that each task does not write a file per month.

    A table with a `key` supports upserts. New rows replace existing rows with the same key, unless `combine` is
    set to merge them into one.
    """

    sort_by: tuple[str, ...] = ()
    day_column: str | None = None
    scattered: bool = False
    key: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class Seed:
    """External Parquet data used as a table's initial contents. It is read in place and never modified."""

    path: str
    schema: str


@dataclass(frozen=True)
class TablePart:
    """The output of one write, with its active days and the days replaced by later writes.

    A part without a folder represents the table's seed.
    """

    version: int = 0
    folder: str | None = None
    rows: int | None = None
    days: list[str] = field(default_factory=list)
    replaced_days: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `begun` is the latest version that discarded all earlier rows."""

    number: int = 0
    schema: str | None = None
    parts: list[TablePart] = field(default_factory=list)
    state: dict[str, Any] = field(default_factory=dict)
    begun: int = 0

    @property
    def days(self) -> set[date | None]:
        """The days that have rows; None represents rows with a null date."""
        labels = {label for part in self.parts for label in part.days}
        return {
            None if label == _UNDATED_LABEL else date.fromisoformat(label)
            for label in labels
        }

    @property
    def last_write(self) -> TableVersion:
        """This version restricted to the parts that it added."""
        return dataclasses.replace(
            self, parts=[part for part in self.parts if part.version == self.number]
        )

    def writes_on(self, days: Collection[Day]) -> int:
        """Count the parts that must be scanned to read `days`."""
        labels = _day_labels(days)
        return sum(not labels.isdisjoint(part.days) for part in self.parts)


def _day_labels(days: Collection[Day]) -> set[str]:
    return {str(day) if day else _UNDATED_LABEL for day in days}


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in df.dtypes
    )


class Table:
    """A versioned Parquet table at `path`. Each write returns the version it committed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = TableLayout(),
        seed: Seed | None = None,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._seed = seed
        self._files = HadoopFiles(spark)
        self._newest = self.version(0)

    def version(self, number: int) -> TableVersion:
        """Load a version by number. Version 0 is the table before its first write."""
        if number == 0:
            return (
                TableVersion(schema=self._seed.schema, parts=[TablePart()])
                if self._seed
                else TableVersion()
            )
        manifest = json.loads(self._files.read_text(self._version_file(number)))
        return TableVersion(
            **{**manifest, "parts": [TablePart(**part) for part in manifest["parts"]]}
        )

    def current(self) -> TableVersion:
        """Return the latest committed version, including commits from other jobs."""
        number, step = self._newest.number, 1
        # Version numbers are contiguous, so exponential search finds the latest without listing them all.
        while step:
            found = self._files.exists(self._version_file(number + step))
            number, step = (number + step, step * 2) if found else (number, step // 2)
        if number != self._newest.number:
            self._newest = self.version(number)
        return self._newest

    def exists(self) -> bool:
        return self.current().schema is not None

    @property
    def state(self) -> State:
        """The job state saved with the latest commit."""
        return self.current().state

    def read(
        self, version: TableVersion | None = None, days: Collection[Day] | None = None
    ) -> DataFrame:
        """Read a snapshot of `version`, by default the current one. Later writes don't affect the result.

        If `days` is given, return only those days and scan only the folders that contain them.
        """
        return self._rows(version or self.current(), days).drop(_VERSION_COLUMN)

    def read_marking_new(self, since: TableVersion) -> DataFrame:
        """Read the current version with an `is_new` column that flags rows written after `since`."""
        df = self._rows(self.current())
        return df.selectExpr(
            f"* EXCEPT ({_VERSION_COLUMN})",
            f"nvl({_VERSION_COLUMN}, 0) > {since.number} AS is_new",
        )

    def written_after(
        self, number: int, version: TableVersion | None = None
    ) -> DataFrame:
        """Return the rows of `version` written after version `number`, without scanning older folders."""
        version = version or self.current()
        newer = dataclasses.replace(
            version, parts=[part for part in version.parts if part.version > number]
        )
        return (
            self._rows(newer)
            .filter(col(_VERSION_COLUMN) > number)
            .drop(_VERSION_COLUMN)
        )

    def select_statement(self, version: TableVersion) -> str:
        """Build a Spark SQL query for a version written only by `replace` and by upserts without `combine`."""
        fields = self.read(version).dtypes
        key = self.layout.key
        columns = ", ".join(f"`{name}`" for name, _ in fields)
        readable_parts = [part for part in version.parts if self._paths(part, None)]
        sources = [
            f"parquet.`{self.path}/data/{part.folder}`" for part in readable_parts
        ]
        if not sources:
            return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS `{name}`' for name, dtype in fields)} WHERE false"
        if len(version.parts) == 1:
            return f"SELECT {columns} FROM {sources[0]}"
        selects = [
            f"SELECT {columns}, {_VERSION_COLUMN}, {_TOMBSTONE_COLUMN} FROM {source}"
            for source in sources
        ]
        return (
            f"SELECT {columns} FROM ({' UNION ALL '.join(selects)}) older "
            f"ANTI JOIN ({' UNION ALL '.join(selects[1:] or selects)}) newer "
            f"ON older.{key} <=> newer.{key} AND older.{_VERSION_COLUMN} < newer.{_VERSION_COLUMN} WHERE {_TOMBSTONE_COLUMN} IS NULL"
        )

    def count(self, version: TableVersion | None = None) -> int:
        """Return the row count, avoiding a scan if the counts in the manifest are still valid."""
        version = version or self.current()
        has_upserts = self.layout.key and len(version.parts) > 1
        if has_upserts or any(
            part.rows is None or part.replaced_days for part in version.parts
        ):
            return self.read(version).count()
        return sum(part.rows for part in version.parts)

    def replace(self, df: DataFrame, state: State | None = None) -> TableVersion:
        """Replace the entire table with `df`."""
        base = self.current()
        return self._publish(
            base, _schema_ddl(df), [self._write(base, df)], state, anew=True
        )

    def append(self, df: DataFrame, state: State | None = None) -> TableVersion:
        """Append `df` without modifying existing rows."""
        base = self.current()
        return self._publish(
            base, _schema_ddl(df), [*base.parts, self._write(base, df)], state
        )

    def replace_days(
        self, df: DataFrame, days: Collection[Day], state: State | None = None
    ) -> TableVersion:
        """Replace `days`, and any other days present in `df`, with `df`. The remaining days are not rewritten."""
        base = self.current()
        new_part = self._write(base, df)
        replaced_days = _day_labels(days).union(new_part.days)
        retained_parts = [
            dataclasses.replace(
                part,
                days=sorted(set(part.days) - replaced_days),
                replaced_days=sorted(
                    replaced_days.intersection(part.days).union(part.replaced_days)
                ),
            )
            for part in base.parts
            if not replaced_days.issuperset(part.days)
        ]
        return self._publish(base, _schema_ddl(df), [*retained_parts, new_part], state)

    def upsert(
        self,
        df: DataFrame,
        state: State | None = None,
        rewrite: bool = False,
        emptied: DataFrame | None = None,
    ) -> TableVersion:
        """Upsert `df` by key and delete the keys in `emptied`.

        Normally only the changes are written, without reading existing rows, and they are merged on read. The
        whole table is rewritten if `rewrite` is set or the accumulated upserts reach the compaction thresholds.
        """
        base, schema = self.current(), _schema_ddl(df)
        df = self._stamped(base, df)
        if emptied is not None:
            tombstones = self._stamped(
                base, emptied.withColumn(_TOMBSTONE_COLUMN, lit(True))
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        num_retained = 0 if rewrite else self._parts_to_keep(base)
        if parts_to_compact := base.parts[num_retained:]:
            changes = self._scan(schema, parts_to_compact[1:]).unionByName(df)
            df = self._overlaid(self._scan(schema, parts_to_compact[:1]), changes)
            df = df if num_retained else df.filter(isnull(_TOMBSTONE_COLUMN))
        return self._publish(
            base, schema, [*base.parts[:num_retained], self._write(base, df)], state
        )

    def save_state(self, state: State) -> TableVersion:
        """Commit job state without changing any rows."""
        base = self.current()
        return self._publish(base, base.schema, base.parts, state)

    def drop(self) -> TableVersion:
        """Logically drop the table, including its seed and job state. No files are deleted."""
        return self._publish(self.current(), None, [], None, anew=True)

    def superseded_folders(self, *retained_versions: int) -> list[str]:
        """List the data folders not referenced by the current version or any of `retained_versions`."""
        versions = [self.current(), *map(self.version, retained_versions)]
        in_use = {part.folder for version in versions for part in version.parts}
        names = self._files.sizes(f"{self.path}/data")
        # A folder numbered above the current version may belong to a write that is still running.
        candidates = {
            name for name in names if int(name.split("-")[0]) <= versions[0].number
        }
        return [f"{self.path}/data/{name}" for name in sorted(candidates - in_use)]

    def _parts_to_keep(self, version: TableVersion) -> int:
        """Return the number of leading parts that the next upsert excludes from compaction.

        Partial compaction skips leading parts that have more rows than all later parts combined.
        """
        sizes = [part.rows for part in version.parts[1:]]
        if len(sizes) < _COMPACTION_UPSERT_THRESHOLD:
            return len(version.parts)
        if sum(sizes) >= _COMPACTION_RATIO_THRESHOLD * self.count(
            dataclasses.replace(version, parts=version.parts[:1])
        ):
            return 0
        return next(
            (
                index
                for index, size in enumerate(sizes, 1)
                if size <= sum(sizes[index:])
            ),
            len(sizes),
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}.json"

    def _rows(
        self, version: TableVersion, days: Collection[Day] | None = None
    ) -> DataFrame:
        if version.schema is None:
            raise TableNotFoundError(f"nothing is stored at {self.path}")
        day_filter = None if days is None else _day_labels(days)
        if self.layout.key and len(version.parts) > 1:
            base_parts = version.parts[:1]
            upserts = version.parts[1:]
            df = self._overlaid(
                self._scan(version.schema, base_parts, day_filter),
                self._scan(version.schema, upserts),
            )
            df = df if day_filter is None else self._on_days(df, day_filter)
        else:
            df = self._scan(version.schema, version.parts, day_filter)
        return (
            df.filter(isnull(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
            if self.layout.key
            else df
        )

    def _overlaid(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        key = self.layout.key
        combine = self.layout.combine
        if combine:
            changed, unchanged = (
                filter_by_keys(base_df, changes.select(key), key, how)
                for how in ("semi", "anti")
            )
            combined = combine(changed.unionByName(changes).drop(*RESERVED_COLUMNS))
            return unchanged.unionByName(combined, allowMissingColumns=True)
        latest_versions = changes.groupBy(col(key).alias("_changed")).agg(
            F.max(_VERSION_COLUMN).alias("_newest")
        )
        is_superseded = expr(
            f"{key} <=> _changed AND nvl({_VERSION_COLUMN}, 0) < _newest"
        )
        return base_df.unionByName(changes).join(
            latest_versions, is_superseded, "left_anti"
        )

    def _paths(self, part: TablePart, day_filter: set[str] | None) -> list[str]:
        if not (part.folder or self._seed):
            raise TableNotFoundError(
                f"{self.path} started from data elsewhere, which was not found"
            )
        folder = f"{self.path}/data/{part.folder}" if part.folder else self._seed.path
        if not self.layout.day_column:
            return [folder]
        labels = part.days if day_filter is None else day_filter.intersection(part.days)
        return [
            f"{folder}/{_MONTH_COLUMN}={month}"
            for month in sorted({day.rsplit("-", 1)[0] for day in labels})
        ]

    def _scan(
        self, schema: str, parts: list[TablePart], day_filter: set[str] | None = None
    ) -> DataFrame:
        schema = f"{schema}, {_VERSION_COLUMN} int" + (
            f", {_TOMBSTONE_COLUMN} boolean" if self.layout.key else ""
        )
        paths = [path for part in parts for path in self._paths(part, day_filter)]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        if day_filter is not None and not all(
            day_filter.issuperset(part.days) for part in parts
        ):
            df = self._on_days(df, day_filter)
        replaced = ", ".join(
            f"'{part.version}/{label}'"
            for part in parts
            for label in part.replaced_days
        )
        if replaced:
            df = df.filter(
                f"concat({_VERSION_COLUMN}, '/', {self._day_label()}) NOT IN ({replaced})"
            )
        return df

    def _on_days(self, df: DataFrame, day_filter: set[str]) -> DataFrame:
        day_col = self.layout.day_column
        dates = (
            ", ".join(
                f"DATE '{label}'" for label in sorted(day_filter - {_UNDATED_LABEL})
            )
            or "NULL"
        )
        return df.filter(
            f"{day_col} IN ({dates})"
            + (f" OR {day_col} IS NULL" if _UNDATED_LABEL in day_filter else "")
        )

    def _stamped(self, base: TableVersion, df: DataFrame) -> DataFrame:
        """Add any missing metadata columns. Rows that are only being compacted keep their original version."""
        metadata_cols = {_VERSION_COLUMN: lit(base.number + 1)}
        if self.layout.key:
            metadata_cols[_TOMBSTONE_COLUMN] = lit(None).cast("boolean")
        return df.withColumns(
            {
                name: column
                for name, column in metadata_cols.items()
                if name not in df.columns
            }
        )

    def _day_label(self) -> str:
        return f"coalesce(string({self.layout.day_column}), '{_UNDATED_LABEL}')"

    def _write(self, base: TableVersion, df: DataFrame) -> TablePart:
        number = base.number + 1
        folder = f"{number:08d}-{uuid4().hex[:12]}"
        day_col = self.layout.day_column
        sort_cols = list(self.layout.sort_by)
        partition_cols = []
        metrics = [
            expr(
                f"count_if({_TOMBSTONE_COLUMN} IS NULL) AS rows"
                if self.layout.key
                else "count(*) AS rows"
            )
        ]
        df = self._stamped(
            base, df.hint("rebalance", day_col) if self.layout.scattered else df
        )
        if day_col:
            metrics.append(expr(f"collect_set({self._day_label()}) AS days"))
            df = df.withColumn(
                _MONTH_COLUMN, expr(f"substring_index({self._day_label()}, '-', 2)")
            )
            sort_cols = [_MONTH_COLUMN, day_col, *sort_cols]
            partition_cols = [_MONTH_COLUMN]
        observation = Observation()
        df = df.observe(observation, *metrics)
        if sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
        df.write.parquet(f"{self.path}/data/{folder}", partitionBy=partition_cols)
        return TablePart(
            number,
            folder,
            observation.get["rows"],
            sorted(observation.get.get("days", [])),
        )

    def _publish(
        self,
        base: TableVersion,
        schema: str | None,
        parts: list[TablePart],
        state: State | None,
        anew: bool = False,
    ) -> TableVersion:
        number = base.number + 1
        last_reset_version = (
            number
            if anew and any(part.rows != 0 for part in base.parts)
            else base.begun
        )
        version = TableVersion(
            number, schema, parts, dict(state or {}), last_reset_version
        )
        self._files.create_text(
            self._version_file(version.number), json.dumps(dataclasses.asdict(version))
        )
        self._newest = version
        return version
