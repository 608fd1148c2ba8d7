"""A keyed merge-on-read table that supports frequent small upserts without a full rewrite for each."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from wakeline.runtime import COMPACTION_THRESHOLD, materialize
from wakeline.sources.store import Store

_SETTLED, _RECENT = "settled", "recent"


@dataclass(frozen=True)
class ChangeLog:
    """A table that appends updates to the `recent` tier and uses `combine` to reduce each key to its current row.

    The whole table is compacted once the `recent` tier has as many rows as the `settled` tier, which bounds the
    amortized rewrite cost per changed row. In between, recent files are compacted whenever too many accumulate.

    Attributes:
        table: the table's name in the store.
        combine: merges all versions of a key; must give the same result in one pass or incrementally, in any order.
        by: additional partition columns, used for partition pruning on the settled tier.
    """

    table: str
    combine: Callable[[DataFrame], DataFrame]
    by: tuple[str, ...] = ()

    def versions(
        self,
        store: Store,
        schema_like: DataFrame | str,
        settled_filter: Column | bool = True,
    ) -> DataFrame:
        """Return all recent rows and the settled rows matching `settled_filter`, without merging versions."""
        if not store.has_table(self.table):
            return store.read_or_empty(self.table, schema_like)
        recent, settled = (
            store.read(self.table, [tier]) for tier in (_RECENT, _SETTLED)
        )
        return recent.union(settled.filter(lit(settled_filter))).drop("tier")

    def read(self, store: Store, schema_like: DataFrame | str) -> DataFrame:
        """Return the current row for each key."""
        versions = self.versions(store, schema_like)
        return self.combine(versions) if store.has_table(self.table) else versions

    def update(self, store: Store, changes: DataFrame) -> None:
        """Upsert new row versions, compacting when needed. Call once per load."""
        changes = materialize(changes)
        counts = store.notes.setdefault(
            f"{self.table}_sizes", {_SETTLED: 0, _RECENT: 0, "appends": 0}
        )
        if not (change_count := changes.count()):
            return
        counts.update(
            {_RECENT: counts[_RECENT] + change_count, "appends": counts["appends"] + 1}
        )
        if counts[_RECENT] >= counts[_SETTLED]:
            counts.update(
                {
                    _SETTLED: self._merge(store, changes, [_SETTLED, _RECENT]),
                    _RECENT: 0,
                    "appends": 0,
                }
            )
        elif counts["appends"] > COMPACTION_THRESHOLD.of(changes.sparkSession):
            counts.update(
                {_RECENT: self._merge(store, changes, [_RECENT]), "appends": 1}
            )
        else:
            self._append(store, changes, _RECENT)

    def _merge(self, store: Store, changes: DataFrame, tiers: list[str]) -> int:
        """Compact `changes` and the given tiers into the first tier, and return its row count."""
        existing = store.read_or_empty(self.table, changes, tiers).select(
            *changes.columns
        )
        store.retire(self.table, tiers)
        self._append(
            store,
            self.combine(existing.union(changes)).select(*changes.columns),
            tiers[0],
        )
        return store.read(self.table, tiers[:1]).count()

    def _append(self, store: Store, df: DataFrame, tier: str) -> None:
        store.append(self.table, df.withColumn("tier", lit(tier)), ["tier", *self.by])
