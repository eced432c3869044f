"""Parquet tables with atomic, idempotent commits.

Each write goes to a new folder and becomes visible once a small commit file references it. Readers
therefore never see partial writes, an interrupted job leaves the table unchanged, and files being
read are never modified. A write fails if another was committed since it read the table.
"""

import operator
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
)

from starsift.errors import ConcurrentCommitError
from starsift.operators.joins import broadcast_if_small
from starsift.schemas import Schema, to_ddl, create_local_df
from starsift.sources.scratch import stage, write_with_metrics
from starsift.sources.storage import Folder, resolve_folder

ROWS_PER_BUCKET = 200_000_000

_FOLDERS_PER_COMMIT = 64
_LATEST_FILE = "latest.json"


class Transaction(NamedTuple):
    """An idempotency key, used to detect and skip a write that is replayed after a restart."""

    writer: str
    token: str


@dataclass(frozen=True)
class Commit:
    """A table version, made up of its `folders` plus those of the commit numbered `earlier`.

    `tokens` holds each writer's latest token. `rows` excludes adopted data, which has no `buckets`.
    """

    number: int = 0
    folders: Sequence[str] = ()
    earlier: int | None = None
    rows: int = 0
    buckets: int = 0
    tokens: dict[str, str] = field(default_factory=dict)

    def has(self, transaction: Transaction | None) -> bool:
        """Return whether `transaction` is the last one committed by its writer."""
        return (
            bool(transaction)
            and self.tokens.get(transaction.writer) == transaction.token
        )


class CommittedTable:
    """Base class for tables that can be read as of a commit and initialised from existing data."""

    def __init__(self, spark: SparkSession, location: str, schema: Schema):
        self.spark = spark
        self.schema = schema
        self.folder = resolve_folder(spark, location)
        self._log = Folder(self.folder.child("_commits"))

    def head(self) -> Commit:
        """Return the latest commit, or commit 0 if the table has never been written."""
        head = (
            Commit(**self._log.read_json(_LATEST_FILE))
            if self._log.exists(_LATEST_FILE)
            else Commit()
        )
        # A writer may have stopped after committing but before updating the latest-commit pointer.
        while self._log.exists(_commit_file_name(head.number + 1)):
            head = self._commit(head.number + 1)
        return head

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read a commit (default: the latest) as a single scan, isolated from later commits."""
        return self._scan(self._folders(commit or self.head()))

    def adopt(self, *locations: str) -> None:
        """Initialise the table from existing Parquet data, which is never copied or modified."""
        self._publish(
            Commit(),
            folders=[resolve_folder(self.spark, path).location for path in locations],
        )

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed writes. Delete only while no job runs."""
        prefix = f"{self.folder.location}/"
        referenced = {
            folder.removeprefix(prefix).split("/")[0]
            for folder in self._folders(self.head())
        }
        data_folders = [
            name for name in self.folder.subfolders() if name.startswith("data-")
        ]
        return [
            self.folder.child(name) for name in data_folders if name not in referenced
        ]

    def _commit(self, number: int) -> Commit:
        return Commit(**self._log.read_json(_commit_file_name(number)))

    def _folders(self, commit: Commit) -> list[str]:
        folders = list(commit.folders)
        while commit.earlier:
            commit = self._commit(commit.earlier)
            folders += commit.folders
        return folders

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        if not (folders := sorted(folders)):
            return create_local_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *folders, recursiveFileLookup=True
        )

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.schema.items())
        )

    def _new_location(self) -> str:
        return self.folder.child(f"data-{uuid.uuid4().hex}")

    def _publish(
        self, read: Commit, transaction: Transaction | None = None, **changes: Any
    ) -> None:
        tokens = read.tokens | dict([transaction] if transaction else [])
        commit = replace(read, number=read.number + 1, tokens=tokens, **changes)
        if self._log.exists(_commit_file_name(commit.number)):
            raise ConcurrentCommitError(
                f"{self.folder.location} changed after commit {read.number}"
            )
        for name in (_commit_file_name(commit.number), _LATEST_FILE):
            self._log.write_json(name, asdict(commit))


class Table(CommittedTable):
    """A table that supports appends and full overwrites."""

    def append(self, rows: DataFrame, transaction: Transaction | None = None) -> int:
        """Append rows and return the row count. Empty and replayed writes commit nothing."""
        head = self.head()
        if head.has(transaction):
            return 0
        location, row_count = self._write(rows)
        if len(head.folders) >= _FOLDERS_PER_COMMIT:
            head = replace(head, folders=(), earlier=head.number)
        if row_count:
            self._publish(
                head,
                transaction,
                folders=[*head.folders, location],
                rows=head.rows + row_count,
            )
        return row_count

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table with `rows`, which may be read from the table itself."""
        head = self.head()
        location, row_count = self._write(rows)
        self._publish(
            head, folders=[location] if row_count else [], earlier=None, rows=row_count
        )
        return row_count

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        location = self._new_location()
        return (
            location,
            write_with_metrics(self._typed(rows), location, rows=count("*"))["rows"],
        )


class KeyedTable(CommittedTable):
    """A table with one row per key, partitioned by `partitions` and then bucketed by key hash.

    A cell is one bucket of one partition. Updates are copy-on-write and rewrite only affected cells,
    so reads remain plain scans. The bucket count doubles whenever the table outgrows it. Partition
    values must be valid in folder names.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        key: Sequence[str],
        partitions: Mapping[str, Column] | None = None,
    ):
        super().__init__(spark, location, schema)
        self.key = list(key)
        self.partitions = dict(partitions or {})

    def read_partition(self, name: str, value: str) -> DataFrame:
        """Read the rows with the given partition value, pruning all other partitions."""
        head = self.head()
        folders = (
            path
            for path in head.folders
            if f"/{name}={value}/" in path or not head.buckets
        )
        return self._scan(folders).where(self.partitions[name] == value)

    def update(
        self,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        transaction: Transaction | None = None,
    ) -> int:
        """Upsert rows and return the input row count. Empty and replayed updates commit nothing.

        `merge` reduces the incoming rows and the existing rows with matching keys to one row per
        key. Each merged row must belong to the same partition as one of its source rows.
        """
        head = self.head()
        if head.has(transaction):
            return 0
        cell_path = self._cell(max(head.buckets, 1))
        changes_df, metrics = stage(
            self._typed(rows), "changes", rows=count("*"), cells=collect_set(cell_path)
        )
        if not metrics["rows"]:
            return 0

        keys_df = changes_df.select(
            *(col(name).alias(f"changed_{name}") for name in self.key)
        )
        keys_df = broadcast_if_small(keys_df, metrics["rows"])
        join_condition = reduce(
            operator.and_, (expr(f"{c} <=> changed_{c}") for c in self.key)
        )
        existing_count = head.rows if head.buckets else self.read(head).count()
        buckets = max(
            head.buckets, _compute_num_buckets(existing_count + metrics["rows"])
        )
        affected_folders = set(head.folders)
        unaffected_count = 0
        if buckets == head.buckets:
            affected_folders = self._touched(
                head, set(metrics["cells"]), keys_df, join_condition
            )
            unaffected_count = existing_count - self._scan(affected_folders).count()

        existing_df = self._scan(affected_folders)
        merged_df = self._typed(
            merge(
                existing_df.join(keys_df, join_condition, "left_semi").union(changes_df)
            )
        )
        new_folders, row_count = self._write(
            existing_df.join(keys_df, join_condition, "left_anti").union(merged_df),
            buckets,
        )
        folders = sorted(set(head.folders) - affected_folders | set(new_folders))
        self._publish(
            head,
            transaction,
            folders=folders,
            rows=unaffected_count + row_count,
            buckets=buckets,
        )
        return metrics["rows"]

    def overwrite(self, rows: DataFrame, read: Commit | None = None) -> int:
        """Overwrite the table. If `rows` is derived from it, pass the source commit as `read`."""
        head = read or self.head()
        buckets = _compute_num_buckets(rows.count())
        new_folders, row_count = self._write(self._typed(rows), buckets)
        self._publish(head, folders=new_folders, rows=row_count, buckets=buckets)
        return row_count

    def _levels(self, buckets: int) -> dict[str, Column]:
        return self.partitions | {"bucket": pmod(xxhash64(*self.key), lit(buckets))}

    def _cell(self, buckets: int) -> Column:
        """Build each row's partition and bucket path, relative to the write's data folder."""
        partition_cols = self._levels(buckets).items()
        return concat_ws(
            "/", *(concat(lit(f"{name}="), value) for name, value in partition_cols)
        )

    def _touched(
        self, head: Commit, cells: set[str], keys: DataFrame, join_condition: Column
    ) -> set[str]:
        """Return the folders of `cells`, plus others in the same buckets holding a changed key."""
        folder_by_cell = {
            "/".join(path.split("/")[-len(self.partitions) - 1 :]): path
            for path in head.folders
        }
        buckets = {cell.split("/")[-1] for cell in cells}
        candidates = [
            path
            for c, path in folder_by_cell.items()
            if c not in cells and c.split("/")[-1] in buckets
        ]
        if candidates:
            matched_cells_df = (
                self._scan(candidates)
                .join(keys, join_condition, "left_semi")
                .select(self._cell(head.buckets))
            )
            cells = cells | {cell for (cell,) in matched_cells_df.distinct().collect()}
        return {folder_by_cell[cell] for cell in cells if cell in folder_by_cell}

    def _write(self, rows: DataFrame, buckets: int) -> tuple[list[str], int]:
        location = self._new_location()
        partition_cols = self._levels(buckets)
        # Rebalance to avoid small files and to split partitions that are too large for one task.
        rebalanced_df = rows.withColumns(partition_cols).hint(
            "rebalance", *partition_cols
        )
        cells = collect_set(self._cell(buckets))
        metrics = write_with_metrics(
            rebalanced_df, location, list(partition_cols), rows=count("*"), cells=cells
        )
        return (
            sorted(f"{location}/{cell}" for cell in metrics["cells"]),
            metrics["rows"],
        )


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _compute_num_buckets(rows: int) -> int:
    return 1 << (rows // ROWS_PER_BUCKET).bit_length()
