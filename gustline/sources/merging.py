"""Upserts into a partitioned table with one row per key.

There are two ways to apply changes. ``merge`` is copy-on-write: it rewrites the affected partitions, which suits
small tables. ``defer`` is merge-on-read: it appends the changes to a journal in the table's ``_merges`` folder, so its
cost depends only on their size. ``read`` applies the journal, and the next merge or ``compact`` writes it to the
partitions.

Overwriting Parquet partitions is not atomic, and a merge reads the same partitions it replaces, so the merged rows
are staged first. If the job fails while copying them into the table, the next write completes the copy. The commit
state is encoded in the name of a marker file, and renaming it commits a write. Concurrent writers are not supported.
"""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.columns import any_of
from gustline.operators.skew import (
    Transform,
    fits_broadcast,
    null_safe_join,
    split_by_bloom_filter,
)
from gustline.schemas import Schema, to_ddl, literal_table
from gustline.sources.folders import Folder
from gustline.sources.tables import Table, cluster_for_write
from gustline.workspace import cached

_POSITION_MARKER_PREFIX = "through_"
_STAGED_PREFIX = "staged_"
_COMPLETE_MARKER = "_COMPLETE"
# Sentinel position for a table whose initial write has started but is not committed.
_EMPTY_POSITION = -(2**63)


class _Progress(NamedTuple):
    """Commit state: the last caller-supplied ``position`` and the counts of ``writes`` and ``journal`` entries."""

    position: int
    writes: int = 0
    journal: int = 0

    def __str__(self) -> str:
        return "_".join(map(str, self))

    @classmethod
    def parse(cls, text: str) -> "_Progress":
        return cls(*map(int, text.split("_")))


@dataclass(frozen=True)
class MergeTarget:
    """An upsert target with one row per combination of ``keys``.

    ``schema`` lists its columns, ending with ``partition_by``. A row's keys must determine its partition. A change
    replaces the existing row with the same key, unless ``fold`` is set: that function receives the union of existing
    and new rows and reduces it to one row per key. The journal is compacted once it has ``max_journal`` entries.
    """

    spark: SparkSession
    table: Table
    schema: Schema
    keys: tuple[str, ...]
    partition_by: str
    fold: Transform | None = None
    max_journal: int = 100

    def read(self) -> DataFrame:
        """Return the current rows, including deferred changes but excluding an uncommitted initial write."""
        progress = self._progress()
        if progress and progress.position == _EMPTY_POSITION:
            return literal_table(self.spark, [], self.schema)
        existing_df = self._stored()
        if pending_merge := self._unfinished(progress):
            staged_df = Table(pending_merge[0].path).read(self.spark, self.schema)
            return existing_df.filter(~self._in_partitions_of(staged_df)).unionByName(
                staged_df
            )
        return (
            self._merged(existing_df, self._journal(progress), self.fold)
            if progress and progress.journal
            else existing_df
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return the rows whose first two keys fall within the per-partition min/max ranges of ``df``.

        Other partitions are pruned, and file statistics skip most of the remaining data.
        """
        leading_keys = self.keys[:2]
        bound_exprs = [
            agg_func(key).cast("string")
            for key in leading_keys
            for agg_func in (F.min, F.max)
        ]

        def build_range_filter(partition: str | None, *bounds: str | None) -> Column:
            predicate = F.col(self.partition_by).cast("string").eqNullSafe(partition)
            for key, *min_max in zip(leading_keys, bounds[::2], bounds[1::2]):
                predicate &= F.col(key).isNull() | F.col(key).between(
                    *(F.lit(bound).cast(self.schema[key]) for bound in min_max)
                )
            return predicate

        key_ranges = (
            df.groupBy(F.col(self.partition_by).cast("string"))
            .agg(*bound_exprs)
            .collect()
        )
        return self.read().filter(
            any_of([build_range_filter(*key_range) for key_range in key_ranges])
        )

    def recover(self) -> int | None:
        """Complete any interrupted merge and return the last committed position."""
        progress = self._finish_staged()
        return (
            None
            if progress is None or progress.position == _EMPTY_POSITION
            else progress.position
        )

    def merge(
        self,
        changes: DataFrame,
        fold: Transform | None = None,
        position: int | None = None,
    ) -> None:
        """Upsert ``changes`` (one row per key) and any journal entries by rewriting the affected partitions.

        For idempotent writes, pass an increasing ``position``, such as the micro-batch id; repeating
        the last position is a no-op.
        """
        self._write(changes, fold or self.fold, position, deferred=False)

    def defer(
        self, changes: DataFrame, position: int | None = None, arranged: bool = False
    ) -> None:
        """Like ``merge``, but only append to the journal. Direct readers see the changes after ``compact``.

        Set ``arranged`` if the changes are already clustered by partition, to skip the shuffle on the initial write.
        """
        self._write(changes, self.fold, position, deferred=True, arranged=arranged)

    def compact(self) -> None:
        """Merge the journal into the table's partitions."""
        progress = self._finish_staged()
        if progress and progress.journal:
            self.merge(literal_table(self.spark, [], self.schema))

    def append_new(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` (one per key) whose keys are not in the table yet, without rewriting any files."""

        def append_sorted(new_df: DataFrame) -> None:
            sorted_df = cluster_for_write(
                new_df, self.partition_by
            ).sortWithinPartitions(self.partition_by, *self.keys[:2])
            self.table.append(sorted_df, self.partition_by)

        self._finish_staged()
        if not self.table.has_data(self.spark):
            append_sorted(df)
            return
        with cached(df) as incoming_df:
            existing_df, keys_df = self.read_near(incoming_df), incoming_df.select(
                *self.keys
            )
            if fits_broadcast(keys_df):
                existing_df = null_safe_join(
                    existing_df, F.broadcast(keys_df), self.keys, "semi"
                )
            append_sorted(null_safe_join(incoming_df, existing_df, self.keys, "anti"))

    def _write(
        self,
        changes: DataFrame,
        fold: Transform | None,
        position: int | None,
        deferred: bool,
        arranged: bool = False,
    ) -> None:
        progress = self._finish_staged() or self._adopt(positioned=position is not None)
        if position is not None and position < progress.position:
            raise ValueError(
                f"{self.table.path} is merged through {progress.position}, which is past {position}"
            )
        if position == progress.position:
            return
        if position is None:
            position = 0 if progress.position == _EMPTY_POSITION else progress.position
        next_progress = _Progress(position, progress.writes + 1)
        changes = changes.select(
            *(F.col(name).cast(dtype) for name, dtype in self.schema.items())
        )
        if progress.position == _EMPTY_POSITION:
            self._write_first(
                changes if arranged else cluster_for_write(changes, self.partition_by),
                progress,
            )
            self._advance(next_progress)
        elif deferred and progress.journal < self.max_journal:
            journal = self._journal_folder(progress)
            entry = f"entry={progress.journal + 1}"
            if journal.has(entry):
                journal.rename(entry, f"uncommitted-{uuid.uuid4().hex}")
            Table(journal.child(entry).path).create(changes)
            self._advance(next_progress._replace(journal=progress.journal + 1))
        else:
            self._rewrite(
                changes.withColumn("_entry", F.lit(progress.journal + 1)),
                fold,
                progress,
                next_progress,
            )

    def _write_first(self, df: DataFrame, progress: _Progress) -> None:
        """Write the initial rows, overwriting any failed attempt. With no data at risk, staging is skipped."""
        if self.table.has_data(self.spark):
            self.table.replace(df, self.partition_by)
            self._log.touch(f"{_POSITION_MARKER_PREFIX}{progress}")
        else:
            self.table.replace_partitions(df, self.partition_by)

    def _rewrite(
        self,
        changes: DataFrame,
        fold: Transform | None,
        progress: _Progress,
        next_progress: _Progress,
    ) -> None:
        changes = (
            changes.unionByName(self._journal(progress))
            if progress.journal
            else changes
        )
        with cached(changes) as incoming_df, self._log.staging(
            f"{_STAGED_PREFIX}{next_progress}"
        ) as staging_dir:
            merged_df = self._merged(
                self._stored().filter(self._in_partitions_of(incoming_df)),
                incoming_df,
                fold,
                to_write=True,
            )
            Table(staging_dir.path).create(merged_df, self.partition_by)
            staging_dir.touch(_COMPLETE_MARKER)
            self._copy_in(staging_dir, next_progress)

    def _merged(
        self,
        existing_df: DataFrame,
        incoming_df: DataFrame,
        fold: Transform | None,
        to_write: bool = False,
    ) -> DataFrame:
        """Merge ``incoming_df`` into ``existing_df``, avoiding a shuffle for nearly all unchanged rows."""

        def apply_changes(matched_df: DataFrame) -> DataFrame:
            merged_df = (fold or self._latest)(
                matched_df.withColumn("_entry", F.lit(0)).unionByName(incoming_df)
            ).select(*self.schema)
            return (
                cluster_for_write(merged_df, self.partition_by)
                if to_write
                else merged_df
            )

        keys_df = incoming_df.select(*self.keys)
        if fits_broadcast(keys_df):
            unchanged_df, affected_df = (
                null_safe_join(existing_df, F.broadcast(keys_df), self.keys, how)
                for how in ("anti", "semi")
            )
        else:
            unchanged_df, affected_df = split_by_bloom_filter(
                existing_df,
                incoming_df.filter(self._in_partitions_of(existing_df)).select(
                    *self.keys
                ),
            )
        return unchanged_df.unionByName(apply_changes(affected_df))

    def _latest(self, versions: DataFrame) -> DataFrame:
        group_cols = list(dict.fromkeys([*self.keys, self.partition_by]))
        values = F.struct(*(name for name in self.schema if name not in group_cols))
        return (
            versions.groupBy(*group_cols)
            .agg(F.max_by(values, "_entry").alias("_values"))
            .select(*group_cols, "_values.*")
        )

    def _stored(self) -> DataFrame:
        return self.table.read(self.spark, self.schema)

    def _in_partitions_of(self, df: DataFrame) -> Column:
        partition_value = F.coalesce(F.col(self.partition_by).cast("string"), F.lit(""))
        affected_partitions = (
            df.select(self.partition_by).distinct().select(partition_value).collect()
        )
        return partition_value.isin([partition for (partition,) in affected_partitions])

    @property
    def _log(self) -> Folder:
        return Folder(self.spark, f"{self.table.path}/_merges")

    def _journal_folder(self, progress: _Progress) -> Folder:
        """Return the current journal folder. Each merge starts a new one, named after its write number."""
        return self._log.child(f"journal_{progress.writes - progress.journal}")

    def _journal(self, progress: _Progress) -> DataFrame:
        path = self._journal_folder(progress).path
        reader = self.spark.read.schema(to_ddl({**self.schema, "entry": "int"})).option(
            "basePath", path
        )
        entries = reader.parquet(
            *(f"{path}/entry={entry}" for entry in range(1, progress.journal + 1))
        )
        return entries.withColumnRenamed("entry", "_entry")

    def _marker(self) -> str | None:
        return next(
            (
                name
                for name in self._log.names()
                if name.startswith(_POSITION_MARKER_PREFIX)
            ),
            None,
        )

    def _progress(self) -> _Progress | None:
        marker = self._marker()
        return (
            _Progress.parse(marker.removeprefix(_POSITION_MARKER_PREFIX))
            if marker
            else None
        )

    def _adopt(self, positioned: bool) -> _Progress:
        has_data = self.table.has_data(self.spark)
        if has_data and positioned:
            raise ValueError(
                f"{self.table.path} holds rows but no record of the input that they cover"
            )
        initial_progress = _Progress(0 if has_data else _EMPTY_POSITION)
        self._log.touch(f"{_POSITION_MARKER_PREFIX}{initial_progress}")
        return initial_progress

    def _unfinished(
        self, progress: _Progress | None
    ) -> tuple[Folder, _Progress] | None:
        """Return the staging folder and progress of a fully staged but uncommitted merge, if any."""
        log = self._log
        for name in log.names():
            if name.startswith(_STAGED_PREFIX):
                staged_progress = _Progress.parse(
                    name.removeprefix(_STAGED_PREFIX).rpartition("-")[0]
                )
                if staged_progress > progress and log.has(f"{name}/{_COMPLETE_MARKER}"):
                    return log.child(name), staged_progress
        return None

    def _finish_staged(self) -> _Progress | None:
        if pending_merge := self._unfinished(self._progress()):
            self._copy_in(*pending_merge)
        return self._progress()

    def _copy_in(self, staging_dir: Folder, next_progress: _Progress) -> None:
        self.table.replace_partitions(
            Table(staging_dir.path).read(self.spark, self.schema), self.partition_by
        )
        self._advance(next_progress)

    def _advance(self, next_progress: _Progress) -> None:
        self._log.rename(self._marker(), f"{_POSITION_MARKER_PREFIX}{next_progress}")
