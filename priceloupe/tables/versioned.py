"""Versioned Parquet tables that can be updated safely while they are being read.

An update is written to a new directory and committed by creating an empty marker file in
``commits/`` that names it. A failed update therefore leaves the table unchanged. The marker name
also records the caller's label for the load or micro-batch, which acts as an idempotency key so
that replays are skipped. A table supports concurrent readers, but only one writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloupe.operators.lookup import Lookup
from priceloupe.storage import Folder, WorkFolder, empty_dataframe


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Reopen the table and retry the update."""


class BatchLabel(str):
    """A micro-batch label. Batches run in order, so it also acts as a high-water mark."""

    @classmethod
    def of(cls, query_id: str, batch_id: int) -> "BatchLabel":
        """Create a label that sorts after those of the query's earlier batches."""
        return cls(f"{query_id}-{batch_id:012d}")

    def is_covered_by(self, label: str) -> bool:
        """Return whether ``label`` identifies this batch or a later one from the same query."""
        return label.rpartition("-")[0] == self.rpartition("-")[0] and label >= self


class _Commit(NamedTuple):
    """A commit whose folder holds the combined changes of commits ``since`` through ``number``."""

    number: int
    since: int
    folder: str
    label: str


class VersionedTable:
    """A table in which each commit writes a full snapshot.

    An instance sees the commits that existed when it was opened, plus its own. It deletes old
    versions that it wrote, retaining the last few because readers may still be scanning them.
    Versions from earlier runs are left in place. Load labels are retained indefinitely, whereas
    a stream only needs its latest batch label retained.
    """

    _versions_kept = 3

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self._root = Folder(spark, path)
        self._markers = Folder(spark, self._root / "commits")
        self._commits = {
            int(number): _Commit(int(number), int(since), folder, unquote(label))
            for number, since, folder, label in (
                m.split(".", 3) for m in self._markers.names()
            )
        }
        self._own: dict[int, tuple[WorkFolder, Callable[[], None]]] = {}

    @property
    def last_label(self) -> str | None:
        """The label of the latest commit, if there is one."""
        return self._commits[self._last].label if self._commits else None

    def has_applied(self, label: str) -> bool:
        """Return whether an update with this label has already been committed."""
        matches = label.is_covered_by if isinstance(label, BatchLabel) else label.__eq__
        return any(matches(commit.label) for commit in self._commits.values())

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty before the first commit."""
        return self._parts()[-1]

    def replace(self, df: DataFrame, label: str) -> bool:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`.

        Returns False without evaluating ``df`` if ``label`` was already applied.
        """
        if self.has_applied(label):
            return False
        self._commit(df, 0, label)
        return True

    def obsolete_folders(self) -> list[str]:
        """Return the paths of superseded versions left by earlier runs, for manual cleanup."""
        existing = set(self._root.names())
        return [
            self._root / old.folder
            for old in self._superseded()
            if old.folder in existing
        ]

    @property
    def _last(self) -> int:
        return max(self._commits, default=-1)

    def _version(self, number: int) -> list[_Commit]:
        """Return the commits that make up the table as of commit ``number``, oldest first."""
        commits = []
        while number in self._commits:
            commits.append(self._commits[number])
            number = commits[-1].since - 1
        return commits[::-1]

    def _parts(self) -> list[DataFrame]:
        reader = self._spark.read.schema(self._schema)
        parts = [
            reader.parquet(self._root / commit.folder)
            for commit in self._version(self._last)
        ]
        return parts or [empty_dataframe(self._spark, self._schema)]

    def _superseded(self) -> list[_Commit]:
        recent_versions = range(self._last, self._last - self._versions_kept, -1)
        retained = {
            commit for number in recent_versions for commit in self._version(number)
        }
        return [commit for commit in self._commits.values() if commit not in retained]

    def _commit(self, df: DataFrame, since: int, label: str) -> None:
        number = self._last + 1
        folder = WorkFolder(
            self._spark, "changes" if since else "snapshot", self._root.path
        )
        try:
            df.select(*self._schema.names).write.mode("append").parquet(folder.path)
            if self._markers.count(f"{number:012d}.*"):
                raise ConcurrentWriteError(
                    f"{self._root.path} was changed since it was opened"
                )
        except Exception:
            folder.remove()
            raise
        marker = f"{number:012d}.{since}.{folder.name}.{quote(label, safe='')}"
        self._own[number] = folder, self._markers.touch(marker)
        self._commits[number] = _Commit(number, since, folder.name, label)
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        for old in self._superseded():
            if old.number in self._own:
                folder, remove_marker = self._own.pop(old.number)
                folder.remove()
                if isinstance(old.label, BatchLabel) and old.label.is_covered_by(
                    self.last_label
                ):
                    remove_marker()
                    del self._commits[old.number]


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, updated by upserts.

    An upsert writes only its own rows. Reads select the latest row per key by ``newest_by``, with
    ties going to the latest commit. Once there are more than ``compact_after`` parts, the newest
    are compacted into one. A part is only rewritten when the later parts together are at least as
    large, so write cost scales with batch size rather than table size.
    """

    _versions_kept = 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_after: int = 8,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._newest_by = list(newest_by)
        self._compact_after = compact_after

    def read(self, work_dir: WorkFolder | None = None) -> DataFrame:
        """Return the current row for each key. The result is valid while ``work_dir`` exists.

        Unchanged rows are not shuffled if the changed keys are small enough to broadcast.
        """
        base, *deltas = parts = self._parts()
        if not deltas:
            return base
        # Join on the hash, which unlike the keys is never null. Collisions only cost extra work.
        key_hash = F.xxhash64(*self._keys).alias("_key")
        delta_keys = Lookup(
            self._versions(deltas).select(key_hash).distinct(), ["_key"], work_dir
        )
        if not delta_keys.is_small:
            return self._resolve(self._versions(parts))
        hashed = base.select("*", key_hash)
        matched = delta_keys.join(hashed, "semi")
        unmatched = delta_keys.join(hashed, "anti")
        return self._resolve(self._versions([matched, *deltas])).union(
            unmatched.drop("_key")
        )

    def read_keys(self, keys: Lookup) -> DataFrame:
        """Return the current rows for ``keys``, scanning the table but shuffling only matches."""
        return self._resolve(keys.join(self._versions(self._parts()), "semi"))

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Upsert a batch with unique keys. Return False if ``label`` was already applied."""
        if self.has_applied(label):
            return False
        self._commit(df, self._last + 1, label)
        commits = self._version(self._last)
        if len(commits) > self._compact_after:
            sizes = [
                Folder(self._spark, self._root / commit.folder).size()
                for commit in commits
            ]
            compactable = [
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            ]
            if compactable:
                compacted = self._resolve(
                    self._versions(self._parts()[compactable[0] :])
                )
                self._commit(compacted, commits[compactable[0]].since, label)
        return True

    def _versions(self, parts: Sequence[DataFrame]) -> DataFrame:
        numbered_parts = (
            part.select(*self._schema.names, F.lit(number).alias("_commit"))
            for number, part in enumerate(parts)
        )
        return reduce(lambda acc, df: acc.union(df), numbered_parts)

    def _resolve(self, versions: DataFrame) -> DataFrame:
        # Each part has at most one row per key, so an extra map-side sort would save nothing.
        sort_order = map(F.desc, [*self._newest_by, "_commit"])
        rank = F.row_number().over(Window.partitionBy(*self._keys).orderBy(*sort_order))
        ranked = versions.repartition(*self._keys).withColumn("_rank", rank)
        return ranked.filter(F.col("_rank") == 1).select(*self._schema.names)


class CountTable(KeyedTable):
    """A table that sums ``weight`` per key across batches and drops keys whose total is 0."""

    def _resolve(self, versions: DataFrame) -> DataFrame:
        totals = versions.groupBy(*self._keys).agg(F.sum("weight").alias("weight"))
        return totals.filter(F.col("weight") != 0)
