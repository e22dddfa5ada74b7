"""Tables that change together: stored months, a log of later changes, one switch.

A change writes only the rows it sets, for one or several tables, into a new
version folder. A marker file, written last, makes all of them visible at once,
so a load that stops half-way leaves every table as it was. Readers lay the
latest change of each key over the stored months. After some changes they are
folded into the months they touch, and folders that nobody reads any more are
removed.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.sources.store import delete_folder, list_folder, mark_complete, month_of

# Changes after which they are folded into the stored months.
FOLD_AFTER = 16
# Rows that one task sorts for a join on their key, which take some dozens of megabytes.
ROWS_PER_TASK = 100_000
_WHOLE, _MONTHS, _CHANGES = "whole", "months", "changes"


def tasks_for(rows: int) -> int:
    """How many tasks should share so many rows, so that none grows with their number."""
    return max(1, math.ceil(rows / ROWS_PER_TASK))


@dataclass
class Content:
    """Where a table's rows are: a folder for each month, and the changes after them."""

    months: dict[str, str] = field(default_factory=dict)
    changes: list[str] = field(default_factory=list)
    # Whether the table was written as a whole, so that its initial rows no longer count.
    whole: bool = False


class ChangeStore:
    """Named tables with one row per key, below a folder of shared storage.

    ``keys`` names each table's key columns, and ``initial`` has its rows before
    any change. These are read in place, as far as the store has no months of its
    own, and never written. One writer at a time may change a store.
    """

    def __init__(self, spark: SparkSession, path: str, keys: dict[str, list[str]],
                 initial: dict[str, DataFrame], date_col: str = "price_date",
                 fold_after: int = FOLD_AFTER):
        self.spark, self.path, self.keys, self.date_col = spark, path, keys, date_col
        self.initial, self.fold_after = initial, fold_after
        # The folders of each complete version, which never change, by part.
        self._known: dict[str, dict[str, list[str]]] = {}
        # The rows of each folder by month, counted when first needed.
        self._counts: dict[str, dict[str, int]] = {}
        # Folders this object wrote, and those of them that the last fold replaced.
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def _versions(self, pending: str | None = None) -> Iterator[tuple[str, dict[str, list[str]]]]:
        """All complete versions in order, each with the entries of its parts.

        A version without its marker is the rest of a change that stopped half-way.
        """
        names = [n for n in list_folder(self.spark, self.path) or [] if n.startswith("version=")]
        for name in names:
            if name in self._known:
                yield name, self._known[name]
                continue
            entries = list_folder(self.spark, f"{self.path}/{name}")
            if "_SUCCESS" in entries or name == f"version={pending}":
                parts = {e: list_folder(self.spark, f"{self.path}/{name}/{e}")
                         for e in entries if e.startswith("part=")}
                if "_SUCCESS" in entries:
                    self._known[name] = parts
                yield name, parts

    def content(self, table: str, pending: str | None = None) -> Content:
        """The folders that make up a table, with those of a change not yet visible."""
        found = Content()
        for version, parts in self._versions(pending):
            for kind in (_WHOLE, _MONTHS, _CHANGES):
                part = f"part={table}-{kind}"
                if part not in parts:
                    continue
                folder = f"{self.path}/{version}/{part}"
                if kind == _CHANGES:
                    found.changes.append(folder)
                    continue
                if kind == _WHOLE:
                    found = Content(whole=True)
                found.changes = []
                found.months |= {e.partition("=")[2]: f"{folder}/{e}" for e in parts[part]
                                 if e.startswith("price_month=")}
        return found

    def read(self, table: str, months: list[str] | None = None,
             pending: str | None = None) -> DataFrame:
        """The current rows of a table, of some months only if given."""
        content, key, month = self.content(table, pending), self.keys[table], month_of(self.date_col)
        base = self._base(table, content)
        if months is not None:
            # The bounds on the date itself reach the scan.
            first, last = (F.lit(f"{m}-01").cast("date") for m in (min(months), max(months)))
            base = base.where((F.col(self.date_col) >= first)
                              & (F.col(self.date_col) <= F.last_day(last)) & month.isin(*months))
        if folders := [f for m, f in content.months.items() if months is None or m in months]:
            base = base.unionByName(self._scan(folders).drop("price_month", "version"),
                                    allowMissingColumns=True)
        if not content.changes:
            return base
        changes = self._scan(content.changes)
        if months is not None:
            changes = changes.where(month.isin(*months))
        tasks = tasks_for(self.row_count(table, months, pending))
        rest = [c for c in changes.columns if c not in (*key, "version")]
        latest = (changes.repartition(tasks, *key)
                  .groupBy(*key).agg(F.max_by(F.struct(*rest), "version").alias("latest"))
                  .select(*key, "latest.*"))
        # Sorted keys take little room in files and much in memory, so Spark would broadcast
        # millions of them without the hint.
        return (base.repartition(tasks, *key)
                .join(latest.select(*key).hint("merge"), key, "left_anti")
                .unionByName(latest, allowMissingColumns=True))

    def _base(self, table: str, content: Content) -> DataFrame:
        """The initial rows that still count: those of months that the store has not written."""
        written = month_of(self.date_col).isin(*content.months)
        return self.initial[table].where(F.lit(False) if content.whole else ~written)

    def row_count(self, table: str, months: list[str] | None = None,
                  pending: str | None = None) -> int:
        """How many rows :meth:`read` goes through, replaced ones included.

        Each folder is counted once, by month, as it never changes.
        """
        content = self.content(table, pending)
        parts = {f: self._scan([f]) for f in (*content.months.values(), *content.changes)
                 if f not in self._counts}
        start = f"{table} before {sorted(content.months)}, {content.whole}"
        if start not in self._counts:
            parts[start] = self._base(table, content)
        for name, rows in parts.items():
            found = rows.groupBy(month_of(self.date_col).alias("m")).count().collect()
            self._counts[name] = {r["m"]: r["count"] for r in found}
        return sum(n for name in (start, *content.months.values(), *content.changes)
                   for m, n in self._counts[name].items() if months is None or m in months)

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.option("basePath", self.path).parquet(*folders).drop("part")

    def touched_months(self, rows: DataFrame) -> list[str]:
        """The months some rows touch: at most one value per calendar month."""
        found = rows.select(month_of(self.date_col).alias("m")).where("m is not null").distinct()
        return sorted(r["m"] for r in found.collect())

    @contextmanager
    def change(self) -> Iterator[Change]:
        """A change of one or several tables that becomes visible as a whole at its end."""
        change = self._new_version()
        yield change
        mark_complete(self.spark, f"{self.path}/version={change.version}")
        if max(len(self.content(t).changes) for t in self.keys) >= self.fold_after:
            self.fold()

    def _new_version(self) -> Change:
        last = max((name for name, _ in self._versions()), default="version=0-")
        number = int(last.removeprefix("version=").partition("-")[0]) + 1
        # The unique part keeps the rest of a stopped write out of the way.
        return Change(self, f"{number:08d}-{uuid.uuid4().hex[:8]}")

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Write tables as a whole, in place of all they held."""
        change = self._new_version()
        for table, rows in tables.items():
            change.write_months(table, rows, _WHOLE)
        mark_complete(self.spark, f"{self.path}/version={change.version}")

    def fold(self) -> None:
        """Rewrite the months that the logged changes touch, and remove unread folders.

        Folders stay until the next fold, for readers that still use them. Only
        folders that this object wrote are removed.
        """
        change, before = self._new_version(), {t: self.content(t) for t in self.keys}
        for table, content in before.items():
            if content.changes:
                months = self.touched_months(self._scan(content.changes))
                change.write_months(table, self.read(table, months), _MONTHS)
        mark_complete(self.spark, f"{self.path}/version={change.version}")
        for folder in self._replaced:
            delete_folder(self.spark, folder)
        self._written -= self._replaced
        current = {f for t in self.keys for f in self.content(t).months.values()}
        self._replaced = self._written - current


class Change:
    """Rows written to a new version of a store, not visible to others yet."""

    def __init__(self, store: ChangeStore, version: str):
        self.store, self.version = store, version

    def _folder(self, table: str, kind: str) -> str:
        return f"{self.store.path}/version={self.version}/part={table}-{kind}"

    def write(self, table: str, rows: DataFrame) -> None:
        """Set the rows of some keys; each key occurs once.

        Every later fold takes in all parts of the change, so its folder can go as a whole.
        """
        rows.write.parquet(self._folder(table, _CHANGES))
        self.store._written.add(f"{self.store.path}/version={self.version}")

    def write_months(self, table: str, rows: DataFrame, kind: str) -> None:
        """Write whole months, sorted on (month, key).

        Each task writes a contiguous run of the order: few files per month, whose
        statistics let filters on series or date skip row groups. A series
        holding many rows is split across tasks by date.
        """
        order = ["price_month", *self.store.keys[table]]
        folder = self._folder(table, kind)
        (rows.withColumn("price_month", month_of(self.store.date_col))
         .repartitionByRange(*order).sortWithinPartitions(*order)
         .write.partitionBy("price_month").parquet(folder))
        self.store._written |= {f"{folder}/{e}" for e in list_folder(self.store.spark, folder)
                                if e.startswith("price_month=")}

    def read(self, table: str, months: list[str] | None = None) -> DataFrame:
        """The table as it will be once the change is visible."""
        return self.store.read(table, months, self.version)
