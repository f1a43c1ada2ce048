"""Parquet tables that change together.

Every write goes to folders of its own, and nothing is replaced in place.  A snapshot lists which
folder holds which partition of each table, in one small file.  That file appears whole or not at
all, so a reader sees every table as of one commit, also while a load runs or after it broke off.
Files of earlier snapshots stay, and readers that opened one keep it.  One writer at a time.

Many small changes in a row can be written together: each row then says from which of these steps on it
belongs to its table and at which one it left, and every step still becomes a snapshot of its own.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each snapshot lists what changed; each of this many lists everything, so few are read to open one.
FULL_EVERY = 64
_LISTING = "snapshot long, table string, partition string, version string, rows long, step long"
_LISTING_TYPES = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in _LISTING.split(", "))])
#: The step at which a row came (0: it was there before the first) and the one at which it went, if any.
SINCE, UNTIL = "_since", "_until"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at `path` (reading its schema is enough)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def as_of_step(rows: DataFrame, step: Column) -> DataFrame:
    """Those of the rows of all steps that the table has after `step`."""
    return rows.where((F.col(SINCE) <= step) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > step)))


class Snapshots:
    """The tables under `root` as of snapshot `number` (the newest one by default; 0 is empty), with
    the writes made through this object since."""

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.number = self._newest() if number is None else number
        #: For each table, the version and the number of rows of each partition.
        self.parts: dict[str, dict[str, tuple[str, int]]] = {}
        #: For each version written in steps, the last step that counts.
        self.steps: dict[str, int] = {}
        self._changed: set[tuple[str, str]] = set()
        self._coming: dict[int, list[tuple[str, str, str, int]]] = defaultdict(list)
        if self.number:
            first = max(1, self.number - self.number % FULL_EVERY)
            listings = spark.read.schema(_LISTING).parquet(*[self._path(i) for i in range(first, self.number + 1)])
            for row in sorted(listings.collect(), key=lambda r: r["snapshot"]):
                self._set(row["table"], row["partition"], row["version"] and (row["version"], row["rows"]))
                if row["step"] is not None:
                    self.steps[row["version"]] = row["step"]

    def _path(self, number: int) -> str:
        return f"{self.root}/_snapshots/{number}"

    def _newest(self) -> int:
        """Numbers have no gaps, so doubling and halving finds the last one without listing them."""
        low, high = 0, 1
        while exists(self.spark, self._path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if exists(self.spark, self._path(middle)) else (low, middle)
        return low

    def _set(self, table: str, partition: str, held: tuple[str, int] | None) -> None:
        parts = self.parts.setdefault(table, {})
        if held:
            parts[partition] = held
        else:
            parts.pop(partition, None)

    def has(self, table: str) -> bool:
        return bool(self.parts.get(table))

    def rows(self, table: str) -> int:
        """The number of rows, known without reading any."""
        return sum(n for _, n in self.parts.get(table, {}).values())

    def read(self, table: str) -> DataFrame:
        folder = f"{self.root}/{table}"
        paths = defaultdict(list)
        for partition, (version, _) in sorted(self.parts[table].items()):
            paths[version if version in self.steps else None].append(f"{folder}/version={version}/{partition}")
        parts = []
        for version, found in paths.items():
            rows = self.spark.read.option("basePath", folder).parquet(*found).drop("version")
            parts.append(as_of_step(rows, F.lit(self.steps[version])).drop(SINCE, UNTIL) if version else rows)
        return reduce(DataFrame.unionByName, parts)

    def write(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = (), replace: bool = False, within: Callable[[str], bool] | None = None) -> DataFrame:
        """Write the partitions of `df` in place of those that the table has; with `replace`, or without
        partitions, in place of the whole table.  Partitions that `within` accepts by their name go even
        if `df` has no rows for them.  Returns the rows written."""
        version, folder = f"v{uuid.uuid4().hex}", f"{self.root}/{table}"
        path = f"{folder}/version={version}"
        df.write.partitionBy(*partition_by).parquet(path)
        written = {}
        if partition_by and exists(self.spark, path):
            counts = self.spark.read.parquet(path).groupBy(*partition_by).count().collect()
            written = {"/".join(f"{c}={row[c]}" for c in partition_by): row["count"] for row in counts}
        elif not partition_by:
            written = {"": self.spark.read.parquet(path).count()}
        old = self.parts.get(table, {})
        replaced = {p for p in old if replace or (p and within and within(p))}
        if not written and replaced == set(old):
            # No partition tells the columns of an empty table, so a file without rows does.
            df.limit(0).coalesce(1).write.mode("overwrite").parquet(path)
            written = {"": 0}
        gone = [p for p in old if p not in written and (p in replaced or not partition_by or (p == "" and written))]
        for partition in gone:
            self._set(table, partition, None)
        for partition, rows in written.items():
            self._set(table, partition, (version, rows))
        self._changed |= {(table, p) for p in [*gone, *written]}
        paths = [f"{path}/{p}" for p in written]
        return self.spark.read.option("basePath", folder).parquet(*paths).drop("version") if paths else df.limit(0)

    def write_steps(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write the partitions of `df`, which has rows, as they are after each of the coming steps; the
        columns SINCE and UNTIL tell them apart.  `commit_steps` makes them visible.  Returns the rows of
        all steps."""
        version = f"v{uuid.uuid4().hex}"
        path = f"{self.root}/{table}/version={version}"
        df.write.partitionBy(*partition_by).parquet(path)
        written = self.spark.read.parquet(path)
        change = F.explode(F.array(F.struct(F.col(SINCE).alias("step"), F.lit(1).alias("n")), F.struct(F.col(UNTIL).alias("step"), F.lit(-1).alias("n"))))
        changes = written.select(*partition_by, change.alias("c")).where("c.step is not null").groupBy(*partition_by, "c.step").agg(F.sum("c.n").alias("n"))
        for row in changes.collect():
            self._coming[row["step"]].append((table, "/".join(f"{c}={row[c]}" for c in partition_by), version, row["n"]))
        return written

    def commit_steps(self, count: int) -> int:
        """Make the steps written since the last commit visible one after the other, each as a snapshot."""
        coming, self._coming = self._coming, defaultdict(list)
        for step in range(1, count + 1):
            for table, partition, version, added in [*(coming[0] if step == 1 else []), *coming[step]]:
                held = self.parts.get(table, {}).get(partition)
                if partition and "" in self.parts.get(table, {}):
                    # The table had no rows so far.
                    self._set(table, "", None)
                    self._changed.add((table, ""))
                self._set(table, partition, (version, added + (held[1] if held and held[0] == version else 0)))
                self.steps[version] = step
                self._changed.add((table, partition))
            self.commit()
        return self.number

    def commit(self) -> int:
        """Make all writes since the last commit visible at once, as the next snapshot."""
        number = self.number + 1
        listed = self._changed
        if number % FULL_EVERY == 0:
            listed = {(table, partition) for table, parts in self.parts.items() for partition in parts}
        held = [(table, partition, *self.parts[table].get(partition, (None, None))) for table, partition in sorted(listed)]
        rows = [dict(zip(_LISTING_TYPES.names, (number, *part, self.steps.get(part[2])))) for part in held]
        self.spark.createDataFrame(pa.Table.from_pylist(rows, _LISTING_TYPES)).coalesce(1).write.mode("overwrite").parquet(self._path(number))
        self.number, self._changed = number, set()
        return number
