"""Merge-on-read tables: writes append only the changes, which are resolved at read time."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slotbook.operators.frames import union_all
from slotbook.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    narrowed,
    splittable_join,
)
from slotbook.sinks.parquet import Marks, ParquetTable

STEPS_BETWEEN_TIDYING = 30

_COMPACTION_THRESHOLD = 0.25
_LAST_STEP = "last_step"


class ChangeLogTable:
    """A base snapshot and its subsequent changes, both stored in the ``log`` table.

    ``resolve`` receives all stored rows for the changed ``keys``, each tagged with the ``_step``
    that wrote it (0 for the base), and returns the current rows for those keys. Changes must have
    non-null keys. The base is rewritten only once the changes reach the compaction threshold.

    Set ``resolves_unchanged`` if ``resolve`` passes through the base rows of unchanged keys.
    Large change sets are then resolved against the full base, avoiding the joins on changed keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        resolves_unchanged: bool = False,
    ):
        self.spark = spark
        self.log = ParquetTable(
            spark, f"{path}/_log", "if(_step = 0, 'base', 'changes')"
        )
        self._keys = list(keys)
        self._resolve = resolve
        self._resolves_unchanged = resolves_unchanged

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self.log.exists()

    def start(self, rows: DataFrame, marks: Marks | None = None) -> None:
        """Overwrite the table with ``rows`` as the new base snapshot."""
        self.log.overwrite(self._logged(rows, 0), marks=marks)

    def record(self, changes: DataFrame, marks: Marks | None = None) -> None:
        """Atomically append ``changes`` as the next step."""
        step = self.log.mark(_LAST_STEP, 0) + 1
        if step % STEPS_BETWEEN_TIDYING == 0:
            self._tidy()
        self.log.append(
            self._logged(changes, step), {**(marks or {}), _LAST_STEP: step}
        )

    def read(self) -> DataFrame:
        """Return the current rows. The result is unaffected by later writes."""
        base = self.log.read(["base"])
        changes = self.log.read(["changes"])
        columns = [name for name in base.columns if not name.startswith("_")]
        if "changes" not in self.log.partitions():
            return base.select(columns)
        change_count = changes.count()
        if self._resolves_unchanged and not is_broadcastable(change_count):
            return self._resolve(base.unionByName(changes)).select(columns)
        changed_keys = broadcast_if_small(
            changes.select(self._keys).distinct(), change_count
        )
        affected = splittable_join(base, changed_keys, self._keys, "semi")
        unaffected = splittable_join(base, changed_keys, self._keys, "anti")
        resolved = self._resolve(affected.unionByName(changes))
        return unaffected.select(columns).union(resolved.select(columns))

    def fold(self) -> None:
        """Compact all changes into a new base snapshot."""
        self.start(self.read())

    def _logged(self, rows: DataFrame, step: int) -> DataFrame:
        return rows.withColumn("_step", lit(step))

    def _tidy(self) -> None:
        changes = self.log.read(["changes"])
        if changes.count() >= _COMPACTION_THRESHOLD * self.log.read(["base"]).count():
            self.fold()
        else:
            self.log.overwrite(changes.hint("rebalance"), ["changes"])


class KeyedTable(ChangeLogTable):
    """A change log table in which each change replaces all rows for a set of keys."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path, keys, self._of_last_step)

    def replace(
        self, changed_keys: DataFrame, rows: DataFrame, marks: Marks | None = None
    ) -> None:
        """Overwrite each key in ``changed_keys`` with its ``rows``, deleting keys that have none."""
        markers = changed_keys.select(self._keys).withColumn("_replaces", lit(True))
        self.record(union_all([rows, markers]), marks)

    def rows_of(self, stored: DataFrame) -> DataFrame:
        """Return the current rows for the keys in the materialized DataFrame ``stored``."""
        lookup_keys = stored.select(self._keys)
        key_count = stored.count()
        candidates = narrowed(self.read(), lookup_keys, self._keys, key_count)
        return candidates.join(
            broadcast_if_small(lookup_keys, key_count), self._keys, "semi"
        )

    def _logged(self, rows: DataFrame, step: int) -> DataFrame:
        log_rows = (
            rows if step else rows.withColumn("_replaces", lit(None).cast("boolean"))
        )
        return super()._logged(log_rows, step)

    def _of_last_step(self, stored: DataFrame) -> DataFrame:
        changes = stored.where("_step > 0")
        latest = (
            changes.where("_replaces")
            .groupBy(self._keys)
            .agg(F.max("_step").alias("_step"))
        )
        return splittable_join(
            changes.where("_replaces IS NULL"), latest, [*self._keys, "_step"]
        )
