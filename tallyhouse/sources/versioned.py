"""Versioned merge-on-read Parquet tables, for jobs that update a few keys of a large table.

Plain Parquet has no MERGE, and rewriting a table for every small batch would cost far more than
the batch itself. Instead, each version writes only its own rows to a new partition, then commits it with a
marker file. Reads exclude rows superseded by later versions. Above `fold_after` partitions, the newer
ones are compacted into one; an older partition is rewritten only once they add up to half its size.

Writes are idempotent per version, and a partition without a commit marker is never read. A job that
versions its writes can therefore be restarted at any point. Each table supports a single writer.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import SkewAwareLookup
from tallyhouse.schema import DATE, BOOLEAN, SERIES_KEY, LONG, build_schema
from tallyhouse.sources.files import list_names, put_marker, get_directory_size
from tallyhouse.sources.monthly import MONTH, write_by_month

_MAX_BROADCAST_HASHES = 2_000_000

ReadFilter = Callable[[DataFrame], DataFrame]


def build_key_filter(keys: DataFrame) -> ReadFilter:
    """Build a read filter that keeps only the rows matching `keys`."""
    return lambda df: df.join(keys, keys.columns, "semi")


class _Commit(NamedTuple):
    """A committed partition covering versions `first` to `last`. Its `kind` is `update` if it may replace rows."""

    first: int
    last: int
    kind: str
    name: str


@dataclass(frozen=True)
class _VersionedTable(ABC):
    """Base class for versioned tables.

    With `by_month`, series-day rows use the `sources.monthly` layout, including those matching `set_apart`.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    _: KW_ONLY
    fold_after: int = 32
    by_month: bool = False
    set_apart: str = "false"

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((commit.last for commit in self._commits()), default=-1)

    def has(self, version: int) -> bool:
        """Return whether this version, or a later one, is committed."""
        return version <= self.last_version()

    def read(self, read_filter: ReadFilter | None = None) -> DataFrame:
        """Return the current rows. `read_filter` is applied to the rows of all versions before they are merged."""
        return self._rows(self._resolved(self._live(), read_filter))

    def written_at(self, version: int) -> DataFrame:
        """Return the rows written by the given version."""
        return self._rows(
            self._scan(
                [
                    commit
                    for commit in self._commits()
                    if commit.first == commit.last == version
                ]
            )
        )

    @abstractmethod
    def _without_replaced(
        self, entries: DataFrame, updates: DataFrame, is_filtered: bool
    ) -> DataFrame:
        """Drop the entries superseded by `updates`."""

    def _entries(self, df: DataFrame) -> DataFrame:
        """Convert rows to entries. An entry is a data row, or a tombstone (`_retracts`) for a key's earlier rows."""
        return df.selectExpr(*self.schema.names, "false AS _retracts")

    def _rows(self, entries: DataFrame) -> DataFrame:
        return entries.filter("NOT _retracts").selectExpr(*self.schema.names)

    def _resolved(
        self, commits: Sequence[_Commit], read_filter: ReadFilter | None = None
    ) -> DataFrame:
        entries = (
            read_filter(self._scan(commits)) if read_filter else self._scan(commits)
        )
        updates = [commit for commit in commits[1:] if commit.kind == "update"]
        return (
            self._without_replaced(
                entries, self._scan(updates), read_filter is not None
            )
            if updates
            else entries
        )

    def _commit(
        self, entries: DataFrame, version: int, kind: str, rebalance: bool = True
    ) -> None:
        if self.has(version):
            return
        versioned_entries = entries.withColumn("_version", F.lit(version).cast(LONG))
        self._add_partition(versioned_entries, version, version, kind, rebalance)
        if len(live_commits := self._live()) > self.fold_after:
            self._fold(live_commits)

    def _fold(self, live_commits: Sequence[_Commit]) -> None:
        sizes = [
            get_directory_size(self.spark, self._path(commit.name))
            for commit in live_commits
        ]
        start = next(
            (
                i
                for i in range(len(live_commits) - 2)
                if sizes[i] <= 2 * sum(sizes[i + 1 :])
            ),
            -2,
        )
        older_commits = live_commits[:start]
        to_compact = live_commits[start:]
        entries = self._resolved(to_compact).select(
            *self.schema.names, "_retracts", "_version"
        )
        if older_commits and any(commit.kind == "update" for commit in to_compact):
            self._add_partition(
                entries, to_compact[0].first, to_compact[-1].last, "update"
            )
        else:
            self._add_partition(
                entries.filter("NOT _retracts"),
                to_compact[0].first,
                to_compact[-1].last,
                "append",
            )

    def _add_partition(
        self,
        entries: DataFrame,
        first: int,
        last: int,
        kind: str,
        rebalance: bool = True,
    ) -> None:
        name = f"{first:012d}-{last:012d}-{kind}-{uuid4().hex}"
        if self.by_month:
            write_by_month(entries, self._path(name), F.expr(self.set_apart), rebalance)
        else:
            entries.write.parquet(self._path(name))
        put_marker(self.spark, f"{self.folder}/commits/{name}")

    def _commits(self) -> list[_Commit]:
        parsed_markers = (
            (name, *name.split("-"))
            for name in list_names(self.spark, f"{self.folder}/commits")
        )
        return [
            _Commit(int(first), int(last), kind, name)
            for name, first, last, kind, _ in parsed_markers
        ]

    def _live(self) -> list[_Commit]:
        """Return the commits that have not been compacted into another, oldest first."""
        live_commits = []
        for commit in sorted(
            self._commits(), key=lambda commit: (commit.first, -commit.last)
        ):
            if not live_commits or commit.first > live_commits[-1].last:
                live_commits.append(commit)
        return live_commits

    def _path(self, name: str) -> str:
        return f"{self.folder}/data/part={name}"

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        metadata_schema = build_schema(
            _retracts=BOOLEAN, _version=LONG, **({MONTH: DATE} if self.by_month else {})
        )
        reader = self.spark.read.schema(StructType([*self.schema, *metadata_schema]))
        if not commits:
            return reader.parquet().limit(0)
        return reader.option("basePath", f"{self.folder}/data").parquet(
            *(self._path(part.name) for part in commits)
        )


@dataclass(frozen=True)
class KeyedTable(_VersionedTable):
    """A table with one row per key: the one with the highest `newest_by`, with ties broken by latest version."""

    newest_by: Sequence[str] = ()

    def start(self, df: DataFrame) -> None:
        """Write version 0 without rebalancing. Columns missing from `df` are not stored and are read as null."""
        present_cols = (name for name in self.schema.names if name in df.columns)
        self._commit(
            df.selectExpr(*present_cols, "false AS _retracts"),
            0,
            "update",
            rebalance=False,
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or update rows without reading existing data. Keys must be unique within `df`."""
        self._commit(self._entries(df), version, "update")

    def _without_replaced(
        self, entries: DataFrame, updates: DataFrame, is_filtered: bool
    ) -> DataFrame:
        """Deduplicate by key. Unfiltered reads avoid shuffling unchanged rows if the updated keys can be broadcast."""
        if is_filtered or updates.count() > _MAX_BROADCAST_HASHES:
            return self._newest(entries)
        key_hashes = F.broadcast(
            updates.select(F.xxhash64(*self.key).alias("_updated"))
        )
        is_updated = F.xxhash64(*self.key) == F.col("_updated")
        return entries.join(key_hashes, is_updated, "anti").union(
            self._newest(entries.join(key_hashes, is_updated, "semi"))
        )

    def _newest(self, entries: DataFrame) -> DataFrame:
        # Repartition by series so that downstream window functions can reuse the same shuffle.
        entries = entries.repartition(*SERIES_KEY) if self.by_month else entries
        window = Window.partitionBy(*self.key).orderBy(*self.newest_by, "_version")
        return (
            entries.withColumn("_next", F.lead("_version").over(window))
            .filter("_next IS NULL")
            .drop("_next")
        )


class MultiRowKeyedTable(_VersionedTable):
    """A table with any number of rows per key, for writers that know which keys they replace.

    Reads scan the table and look up the version at which each key was last replaced.
    """

    def append(self, df: DataFrame, version: int) -> None:
        """Append rows to the table."""
        self._commit(self._entries(df), version, "append")

    def replace(self, keys: DataFrame, df: DataFrame, version: int) -> None:
        """Delete the existing rows for `keys` and insert `df`. A key may be left with no rows."""
        tombstones = keys.selectExpr(*self.key, "true AS _retracts")
        self._commit(
            self._entries(df).unionByName(tombstones, allowMissingColumns=True),
            version,
            "update",
        )

    def _without_replaced(
        self, entries: DataFrame, updates: DataFrame, is_filtered: bool
    ) -> DataFrame:
        tombstones = (
            updates.filter("_retracts")
            .groupBy(*self.key)
            .agg(F.max("_version").alias("_since"))
        )
        return (
            SkewAwareLookup(tombstones, self.key)
            .join(entries, "left")
            .filter("_since IS NULL OR _version >= _since")
        )
