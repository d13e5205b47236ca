"""Append-then-compact storage that keeps each batch's cost proportional to its changes."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chaintape.sources import files
from chaintape.sources.scratch import materialize
from chaintape.sources.tables import Table

FOLD_EVERY = 24

CombineFn = Callable[[DataFrame], DataFrame]


class MergeOnReadTable:
    """A table where a recently changed key may have several rows, merged by ``combine_fn`` on read.

    Changes are appended as files prefixed with the change name. After every ``FOLD_EVERY`` changes,
    the affected partitions are compacted to one row per key. Only a single writer is supported.
    """

    def __init__(self, table: Table, combine_fn: CombineFn):
        self.table, self._combine = table, combine_fn

    def read(self) -> DataFrame:
        """Return the current row for each key, merging only partitions with change files."""
        df = self.table.read()
        changed_partitions = list(_group_files_by_change(df.inputFiles()))
        has_changes = (
            col(self.table.partition_by).cast("string").isin(changed_partitions)
        )
        return df.filter(~has_changes).unionByName(
            self._combine(df.filter(has_changes))
        )

    def add(self, df: DataFrame, name: str | None = None) -> None:
        """Append a change. Pass a stable ``name`` if retries must not double-count its rows.

        ``df`` must not read from this table, because compaction may run before it is evaluated.
        """
        change_names = set().union(*self.unfolded.values())
        if name in change_names:
            return
        # Compaction drops change names, so wait until a new change rules out a retry of the last.
        if len(change_names) >= FOLD_EVERY:
            self.fold(list(self.unfolded))
        name = name or uuid.uuid4().hex
        for partition in self.table.append(df, prefix=f"change.{name}."):
            self.unfolded[partition].add(name)

    def fold(self, partitions: Collection[str]) -> None:
        """Compact ``partitions``, which must be in ``unfolded``, to one row per key."""
        self.table.rewrite(partitions, self._combine)
        for partition in partitions:
            del self.unfolded[partition]

    @cached_property
    def unfolded(self) -> dict[str, set[str]]:
        """The names of uncompacted changes, keyed by partition value."""
        self.table.recover()
        return _group_files_by_change(
            files.glob_paths(self.table.spark, f"{self.table.path}/*=*/change.*")
        )


def _group_files_by_change(paths: list[str]) -> dict[str, set[str]]:
    changes_by_partition = defaultdict(set)
    for partition_dir, filename in (path.split("/")[-2:] for path in paths):
        if filename.startswith("change."):
            changes_by_partition[partition_dir.partition("=")[2]].add(
                filename.split(".")[1]
            )
    return changes_by_partition


class StateCache:
    """Checkpointed state that lets a running stream avoid rescanning the whole day.

    The state can be rebuilt from the stream's output table, so each run starts with an empty cache.
    """

    def __init__(self, combine_fn: CombineFn):
        self._combine, self._parts = combine_fn, []

    @property
    def rows(self) -> DataFrame:
        """The union of all cached rows, not necessarily compacted."""
        return reduce(DataFrame.unionByName, self._parts)

    def add(self, df: DataFrame) -> None:
        """Eagerly checkpoint ``df`` and add it to the cache."""
        self._parts.append(materialize(df))
        if len(self._parts) > FOLD_EVERY:
            self.fold()

    def fold(self) -> None:
        """Compact the cache into a single checkpoint using the combine function."""
        self._parts = [materialize(self._combine(self.rows))]
