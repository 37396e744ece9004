"""Versioned Parquet tables with atomic overwrite, append and merge.

Overwriting a directory in place loses the table if the job fails midway. Instead, each write goes
to a new directory under ``data/``, and a numbered manifest under ``versions/`` then lists the
active directories. Data is always plain Parquet: updates are copy-on-write joins. Large tables are
bucketed by key, so only affected buckets are rewritten. Each table supports a single writer.
"""

import json
import math
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cartlake.operators import merge
from cartlake.operators.merge import DELETED
from cartlake.operators.refusals import REJECTION_COLUMN, filter_rejected
from cartlake.operators.skew import skew_aware_semi_join, split_by_candidate_keys
from cartlake.operators.tables import union_by_name
from cartlake.sources.files import FileSystemClient
from cartlake.sources.views import refresh_views

# Tables are rewritten often and extracts stored per audience, so a high compression ratio pays off.
COMPRESSION = "zstd"
BUCKET_BYTES = 2**30
MAX_APPENDED_FOLDERS = 12
# Smaller change sets are broadcast, so pre-filtering the table by their keys has no benefit.
SIFT_FROM_BYTES = 2**18
_BUCKET, _LIVE = "_bucket", "_live"


@dataclass(frozen=True)
class _Version:
    """The manifest of one table version.

    ``folders`` maps data directories to their sizes in bytes. It includes tombstone directories,
    so merges can see deleted rows.
    """

    origin: str
    schema: str = ""
    folders: dict[str, int] = field(default_factory=dict)
    partition_by: str | None = None
    rule: str | None = None
    key: str | None = None
    buckets: int = 1

    def bucket(self) -> Column:
        return pmod(xxhash64(col(self.key).cast("string")), lit(self.buckets))

    def folders_for(self, keys: DataFrame, key: str) -> list[str]:
        """Return the directories that may contain the keys, pruning buckets where possible."""
        if self.buckets == 1 or key != self.key:
            return list(self.folders)
        bucket_dirs = {
            f"{_BUCKET}={row[0]}"
            for row in keys.select(self.bucket()).distinct().collect()
        }
        return [
            folder
            for folder in self.folders
            if not bucket_dirs.isdisjoint(folder.split("/"))
        ]


class Table:
    """A versioned table or document collection stored as Parquet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystemClient(spark)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._files.exists(self._version_file(1))

    def origin(self) -> str | None:
        """Return an ID that changes only on overwrite, so derived tables detect a new snapshot."""
        return self._version().origin if self.exists() else None

    def read(self, *metadata_columns: str) -> DataFrame:
        """Read the current version with the named metadata columns, isolated from later writes."""
        version = self._version()
        return merge.live_rows(
            self._scan(version.schema, _live(version.folders)), *metadata_columns
        )

    def read_partition(self, name: str) -> DataFrame:
        """Read one partition without listing the directories of any other."""
        version = self._version()
        if not version.partition_by:
            raise ValueError(f"The table at {self.path} is not partitioned.")
        folders = (
            f"{folder}/{version.partition_by}={name}"
            for folder in _live(version.folders)
        )
        rows = self._scan(version.schema, self._written(folders))
        return merge.live_rows(rows).drop(version.partition_by)

    def lookup(self, keys: DataFrame, key: str, hidden: bool = False) -> DataFrame:
        """Return the rows matching the keys, scanning only their buckets.

        Set ``hidden`` to include tombstones and metadata columns.
        """
        version = self._version()
        rows = skew_aware_semi_join(
            self._scan(version.schema, version.folders_for(keys, key)), keys, key
        )
        return rows if hidden else merge.live_rows(rows)

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        rule: str | None = None,
        *,
        key: str | None = None,
        buckets: int = 1,
        origin: str | None = None,
    ) -> "Table":
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        ``rule`` is a SQL expression that computes the ``partition_by`` column, both for this
        write and for rows inserted or updated later.
        """
        new_version = _Version(
            origin or uuid4().hex, "", {}, partition_by, rule, key, buckets
        )
        return self._commit(self._latest_number(), new_version, rows)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> "Table":
        """Rewrite the table with ``transform``, preserving its partitioning and bucketing.

        Tombstones and metadata columns also pass through it, so stale changes are still ignored.
        """
        number = self._latest_number()
        version = self._version(number)
        rows = transform(self._scan(version.schema, version.folders))
        return self._commit(number, version, rows, version.folders)

    def replace_accepted(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with the valid rows and return the rejected rows.

        Both sets are written in a single pass, so validation runs once without caching.
        """
        number = self._latest_number()
        folder = self._write(
            rows.withColumn("accepted", isnull(REJECTION_COLUMN)), ["accepted"]
        )
        accepted, rejected = (
            self._written([f"{folder}/accepted={flag}"]) for flag in ("true", "false")
        )
        schema = _nullable_schema_json(rows.drop(REJECTION_COLUMN))
        self._publish(number + 1, _Version(uuid4().hex, schema, self._sizes(accepted)))
        return filter_rejected(self._scan(_nullable_schema_json(rows), rejected))

    def start_from(self, path: str, schema: StructType) -> "Table":
        """Create the table from existing Parquet data, which is never copied or modified."""
        folders = self._sizes([self._files.qualified(path)])
        return self._publish(
            1, _Version(uuid4().hex, schema.toNullable().json(), folders)
        )

    def append(self, rows: DataFrame) -> "Table":
        """Append rows, compacting small directories in the same write once there are too many."""
        if not (number := self._latest_number()):
            return self.replace(rows)
        version = self._version(number)
        if version.buckets > 1:
            return self.merge(
                rows,
                version.key,
                lambda target, source: union_by_name([target, source]),
            )
        same_schema = (
            _nullable_schema_json(union_by_name([self._scan(version.schema, []), rows]))
            == version.schema
        )
        folders_to_rewrite = (
            _select_folders_to_compact(version.folders)
            if same_schema
            else version.folders
        )
        rows = union_by_name([self._scan(version.schema, folders_to_rewrite), rows])
        return self._commit(number, version, rows, folders_to_rewrite)

    def append_new(self, rows: DataFrame, *key: str, recent: bool = False) -> "Table":
        """Append only rows whose key is not already in the table, making reruns idempotent."""
        return self.append(self.unseen(rows, *key, recent=recent))

    def unseen(self, rows: DataFrame, *key: str, recent: bool = False) -> DataFrame:
        """Return the input rows whose key is not already in the table.

        Set ``recent`` for batches of a log whose key increases over time. It costs an extra pass
        over the batch, but skips stored files whose keys are all below the batch's minimum.
        """
        if not self.exists():
            return rows
        existing = self.read()
        if recent:
            existing = existing.filter(
                col(key[0]) >= rows.agg(F.min(key[0])).first()[0]
            )
        return rows.join(existing, list(key), "left_anti").select(*rows.columns)

    def update(
        self, changes: DataFrame, key: str, version: str | None = None
    ) -> "Table":
        """Update the given columns of existing rows; see ``merge.update_rows``.

        With a ``version`` column, the highest version per key wins regardless of arrival order.
        Without one, ``changes`` must have one row per key and the last write wins.
        """
        changes = merge.latest_per_key(changes, key, version) if version else changes
        update_fn = partial(merge.update_rows, key=key, version=version)
        return self.merge(changes, key, update_fn, others_stay=True)

    def upsert(
        self, changes: DataFrame, key: str, version: str | None = None
    ) -> "Table":
        """Update existing rows as in ``update``, and insert rows with new keys.

        Rows with ``_deleted`` set to true are kept as tombstones in a separate directory, so an
        older change cannot restore them.
        """
        changes = merge.latest_per_key(changes, key, version) if version else changes
        if not self.exists():
            return self.replace(changes)
        upsert_fn = partial(merge.upsert_rows, key=key, version=version)
        return self.merge(changes, key, upsert_fn, others_stay=True)

    def delete(self, keys: DataFrame, key: str) -> "Table":
        """Delete the rows whose ``key`` value appears in ``keys``."""
        return self.merge(
            keys.select(key),
            key,
            lambda target, source: merge.delete_rows(target, source, key),
        )

    def exchange(self, keys: DataFrame, key: str, rows: DataFrame) -> "Table":
        """Delete the rows matching ``keys`` and insert ``rows``, whose keys must be in ``keys``."""
        return self.merge(
            keys.select(key),
            key,
            lambda target, source: union_by_name(
                [merge.delete_rows(target, source, key), rows]
            ),
        )

    def merge(
        self,
        changes: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        others_stay: bool = False,
    ) -> "Table":
        """Rewrite the buckets affected by the changes as ``merge_fn(existing_rows, changes)``.

        The whole table is rewritten only if its schema or key changes or it outgrows its buckets.
        Set ``others_stay`` if ``merge_fn`` neither needs nor modifies rows with unmatched keys.
        Those rows can then be copied through, and only the rest shuffled and sorted for the join.
        """
        number = self._latest_number()
        version = self._version(number)
        staging_folder = self._write(changes)
        changes = self._scan(_nullable_schema_json(changes), [staging_folder])
        schema = _nullable_schema_json(
            merge_fn(self._scan(version.schema, []), changes)
        )
        same_schema = schema == version.schema
        if not (same_schema and changes.isEmpty()):
            required_buckets = math.ceil(sum(version.folders.values()) / BUCKET_BYTES)
            if (
                same_schema
                and key == version.key
                and required_buckets < 2 * version.buckets
            ):
                affected_folders = version.folders_for(changes, key)
            else:
                affected_folders = version.folders
                version = replace(version, key=key, buckets=required_buckets or 1)
            existing = self._scan(version.schema, affected_folders)
            if (
                others_stay
                and self._files.size(self._locate(staging_folder)) > SIFT_FROM_BYTES
            ):
                candidates, unmatched = split_by_candidate_keys(existing, changes, key)
                rows = union_by_name([merge_fn(candidates, changes), unmatched])
            else:
                rows = merge_fn(existing, changes)
            self._commit(number, version, rows, affected_folders)
        self._files.discard(self._locate(staging_folder))
        return self

    def compact(self) -> "Table":
        """Rewrite all rows, unchanged, into a single new directory."""
        return self.rewrite(lambda rows: rows)

    def folders(self) -> list[str]:
        """Return the plain Parquet directories that together contain exactly the current rows."""
        return [self._locate(folder) for folder in _live(self._version().folders)]

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted directories for the deployment's retention policy."""
        version, unused = self._version(), []
        referenced = {tuple(folder.split("/")[1:3]) for folder in version.folders}
        active_write_ids = {write_id for write_id, *_ in referenced}
        for write_id in self._files.list_names(f"{self.path}/data"):
            folder = f"{self.path}/data/{write_id}"
            if write_id not in active_write_ids:
                unused.append(folder)
            elif version.buckets > 1:
                bucket_dirs = (
                    name for name in self._files.list_names(folder) if _BUCKET in name
                )
                unused += [
                    f"{folder}/{name}"
                    for name in bucket_dirs
                    if (write_id, name) not in referenced
                ]
        return unused

    def _commit(
        self,
        number: int,
        version: _Version,
        rows: DataFrame,
        replaced_folders: Iterable[str] = (),
    ) -> "Table":
        """Write rows in the version's layout and commit them in place of ``replaced_folders``."""
        partition_columns = [version.partition_by] if version.partition_by else []
        if version.rule:
            rows = rows.withColumn(version.partition_by, expr(version.rule))
        schema = _nullable_schema_json(rows)
        internal_columns = []
        if DELETED in rows.columns:
            rows = rows.withColumn(_LIVE, ~col(DELETED).eqNullSafe(True))
            internal_columns = [_LIVE]
        if version.buckets > 1:
            internal_columns = [_BUCKET, *internal_columns]
            rows = rows.withColumn(_BUCKET, version.bucket()).hint("rebalance", _BUCKET)
            rows = rows.sortWithinPartitions(
                *internal_columns, *partition_columns, version.key
            )
        added = [self._write(rows, internal_columns + partition_columns)]
        for column in internal_columns:
            children = {
                parent: self._files.list_names(self._locate(parent)) for parent in added
            }
            added = [
                f"{parent}/{name}"
                for parent in added
                for name in children[parent]
                if f"{column}=" in name
            ]
        removed = set(replaced_folders)
        retained = {
            folder: size
            for folder, size in version.folders.items()
            if folder not in removed
        }
        folders = retained | self._sizes(added)
        return self._publish(
            number + 1, replace(version, schema=schema, folders=folders)
        )

    def _write(self, rows: DataFrame, partition_by: list[str] | None = None) -> str:
        path = self._files.new_path(f"{self.path}/data")
        rows.write.parquet(
            path, partitionBy=partition_by or None, compression=COMPRESSION
        )
        return path.removeprefix(f"{self.path}/")

    def _publish(self, number: int, version: _Version) -> "Table":
        self._files.create_text(
            self._version_file(number), json.dumps(asdict(version), indent=1)
        )
        refresh_views(self.path)
        return self

    def _version(self, number: int | None = None) -> _Version:
        number = number or self._latest_number()
        if not number:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return _Version(**json.loads(self._files.read_text(self._version_file(number))))

    def _latest_number(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Version numbers are contiguous, so an exponential search avoids listing every manifest.
        """
        latest, step = 0, 1
        while step:
            if self._files.exists(self._version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _locate(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _written(self, folders: Iterable[str]) -> list[str]:
        return [
            folder for folder in folders if self._files.exists(self._locate(folder))
        ]

    def _sizes(self, folders: Iterable[str]) -> dict[str, int]:
        return {folder: self._files.size(self._locate(folder)) for folder in folders}

    def _scan(self, schema: str, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema)))
        # Allow a table's partitions to span multiple base directories.
        reader = reader.option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(*map(self._locate, folders))


def _nullable_schema_json(rows: DataFrame) -> str:
    return rows.schema.toNullable().json()


def _live(folders: Iterable[str]) -> list[str]:
    return [folder for folder in folders if not folder.endswith(f"/{_LIVE}=false")]


def _select_folders_to_compact(sizes: dict[str, int]) -> list[str]:
    """Select the directories to compact in the next append, once there are too many.

    Takes the two smallest, then each further one that is no larger than the running total.
    """
    selected, total_bytes = [], 0
    for folder in (
        sorted(sizes, key=sizes.get) if len(sizes) >= MAX_APPENDED_FOLDERS else ()
    ):
        if len(selected) < 2 or sizes[folder] <= total_bytes:
            selected.append(folder)
            total_bytes += sizes[folder]
    return selected
