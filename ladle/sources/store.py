"""A folder of warehouse tables with atomic, numbered commits and lists of what each one changed.

A table is cut into parts, each of one or more folders. A write adds new folders and then one record to the commit log,
which names the folders that make up the table from then on. Folders in use are never written to, so readers see whole loads
only, and a job that stops midway leaves folders that no record names.

Commits carry one rising number over all tables of a store. It, not a clock, tells what is new: a table built from others
keeps the number of each input's last change that it has seen, and asks for the rows changed since. One job at a
time writes to a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_TIME = "dwh_load_dt"
CHANGE = "change"
PART = "part"
PARTS_CONF = "spark.ladle.tableParts"
CODEC = "zstd"  # tables are written once and read often
MOST_FOLDERS = 16  # a part with more folders is written anew as one


@dataclass(frozen=True)
class Commit:
    """One record of the log: the table's state from ``number`` on.

    ``changed`` is the last commit that changed rows; ``parts`` maps part names to folders (joined by commas), ``inputs``
    input tables to the ``changed`` number seen of each; ``changes`` is the folder with the changed rows, None after a full write.
    """
    table_name: str
    number: int
    changed: int
    schema: str
    parts: dict[str, str] = field(default_factory=dict)
    changes: str | None = None
    mark: str | None = None
    inputs: dict[str, int] = field(default_factory=dict)


_NAMES = T.MapType(T.StringType(), T.StringType())
_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("number", T.LongType()),
    T.StructField("changed", T.LongType()),
    T.StructField("schema", T.StringType()),
    T.StructField("parts", _NAMES),
    T.StructField("changes", T.StringType()),
    T.StructField("mark", T.StringType()),
    T.StructField("inputs", T.MapType(T.StringType(), T.LongType())),
])


def key_part(spark: SparkSession, keys: Sequence[str], parts: int | None = None) -> Column:
    """The part a row belongs to by its key: one of ``spark.ladle.tableParts`` (8 unless set).

    Taking out a row rewrites its part, so large tables want parts of a few gigabytes.
    """
    return F.pmod(F.xxhash64(*keys), F.lit(parts or int(spark.conf.get(PARTS_CONF, "8")))).cast("string")


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys``, NULLs equal."""
    named = right.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    on = F.lit(True)
    for k in keys:
        on = on & left[k].eqNullSafe(named[f"_{k}"])
    return left.join(named, on, how)


def _differing(old: DataFrame, new: DataFrame, unit: Sequence[str]) -> DataFrame:
    """All rows of units that differ in more than the load time; ``change`` is -1 for ``old`` rows, 1 for ``new`` ones.

    Rows are dealt out once, by unit; both comparisons run where they then lie.
    """
    both = old.withColumn(CHANGE, F.lit(-1)).unionByName(new.withColumn(CHANGE, F.lit(1))).repartition(*unit)
    values = [c for c in old.columns if c != LOAD_TIME]
    more = F.sum(CHANGE).over(Window.partitionBy(*values))
    differs = F.max(F.col("_more") != 0).over(Window.partitionBy(*unit))
    return both.withColumn("_more", more).withColumn("_differs", differs).where("_differs").drop("_more", "_differs")


class TableStore:
    """Numbered Parquet tables under ``root`` (a shared folder on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_commits"
        self._heads: dict[str, Commit] = {}
        self._changes: dict[str, list[tuple[int, str | None]]] = {}
        self._read_log()

    def _read_log(self) -> None:
        state = F.struct(*[f.name for f in _LOG_SCHEMA.fields])
        change = F.when(F.col("changed") == F.col("number"), F.struct("number", "changes"))
        try:
            # One row per table: commit metadata, not data.
            rows = self.spark.read.schema(_LOG_SCHEMA).json(self._log).groupBy("table_name").agg(
                F.max_by(state, "number").alias("head"), F.array_sort(F.collect_list(change)).alias("changes")).collect()
        except Exception as exc:  # an empty store has no log yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return
            raise
        for row in rows:
            head = row["head"].asDict()
            self._heads[row.table_name] = Commit(**head | {"parts": head["parts"] or {}, "inputs": head["inputs"] or {}})
            self._changes[row.table_name] = [tuple(c) for c in row.changes]

    def tables(self) -> list[str]:
        return sorted(self._heads)

    def version(self, name: str) -> int:
        """Number of the table's latest commit, 0 without one."""
        return self._heads[name].number if name in self._heads else 0

    def last_change(self, name: str) -> int:
        """Number of the latest commit that changed rows of the table."""
        return self._heads[name].changed if name in self._heads else 0

    def mark(self, name: str) -> str | None:
        return self._heads[name].mark if name in self._heads else None

    def parts(self, name: str) -> dict[str, str]:
        """The folders that make up the table now, by part; several of one part are joined by commas."""
        return dict(self._heads[name].parts) if name in self._heads else {}

    def is_current(self, name: str, inputs: Sequence[str]) -> bool:
        """Whether ``name`` has seen the last change of each of ``inputs``."""
        own = self._heads.get(name)
        return own is not None and all(own.inputs.get(i) == self.last_change(i) for i in inputs)

    def read(self, name: str, parts: Callable[[str], bool] = lambda part: True) -> DataFrame | None:
        """The table's rows, or those of the parts that ``parts`` picks by name; None if it was never written."""
        head = self._heads.get(name)
        if head is None:
            return None
        schema = T.StructType.fromJson(json.loads(head.schema))
        return self._rows(schema, [path for part, paths in sorted(head.parts.items()) if parts(part) for path in paths.split(",")])

    def _rows(self, schema: T.StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in paths])

    def changes(self, name: str, consumer: str) -> DataFrame | None:
        """Rows that changes of ``name`` took out (``change`` -1) or put in (1) since ``consumer`` last saw it.

        None if that can't be told: the consumer never saw the table, or it was written in full since.
        """
        seen = self._heads[consumer].inputs.get(name) if consumer in self._heads else None
        if seen is None:
            return None
        later = [path for number, path in self._changes[name] if number > seen]
        if None in later:
            return None
        schema = T.StructType.fromJson(json.loads(self._heads[name].schema)).add(CHANGE, T.IntegerType())
        if not later:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, [self._rows(schema, [path]).select(schema.names) for path in later])

    # writing
    def write(self, name: str, df: DataFrame, mark: str | None = None, inputs: Sequence[str] = (),
              part: Column | None = None) -> DataFrame:
        """Write ``df`` as the whole of ``name`` and commit it; return the stored table.

        ``part`` gives the part of each row, for tables that :meth:`replace` will change.
        """
        if part is None:
            self.commit(name, self.stage(name, df), df.schema, mark, inputs)
        else:
            self._commit(name, df.schema, self._write_parts(name, df, part), None, mark, self._seen(inputs))
        return self.read(name)

    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder for ``name`` without publishing it; return the folder."""
        path = self._new_folder(name)
        df.write.mode("errorifexists").option("compression", CODEC).parquet(f"{self.root}/{path}")
        return path

    def commit(self, name: str, path: str, schema: T.StructType, mark: str | None = None, inputs: Sequence[str] = ()) -> None:
        """Publish a staged folder as the whole of ``name``."""
        self._commit(name, schema, {"all": path}, None, mark, self._seen(inputs))

    def replace(self, name: str, rows: DataFrame, keys: Sequence[str], part: Column, replaced: DataFrame | None = None,
                old: DataFrame | None = None, mark: str | None = None, inputs: Sequence[str] = (),
                unit: Sequence[str] | None = None) -> DataFrame:
        """Replace the stored rows of some keys by ``rows``, rewriting only parts that lose a row.

        ``replaced`` names the keys whose rows go (those of ``rows`` by default), ``old`` their stored rows if the caller has
        them. Rows are compared by ``unit``: ``keys`` unless it names more columns. Units whose rows stay the same but for the
        load time are left as they are. The rows taken out and put in are kept as the commit's list of changes; the table
        itself takes new rows from there. ``part`` must follow from a row's columns alone.
        """
        seen, unit = self._seen(inputs), list(unit or keys)
        stored = self.read(name)
        if stored is None:
            return self.write(name, rows, mark, inputs, part)
        rows = self._kept(f"{name}/compared", rows.select(stored.columns))
        fresh = None
        if old is None and replaced is None:
            # Most rows of a load have new keys. Only ids are matched for that, and only known keys are compared.
            known = self._kept(f"{name}/known", _same(stored.select(*keys), rows, keys, "left_semi"))
            fresh, rows, replaced = _same(rows, known, keys, "left_anti"), _same(rows, known, keys, "left_semi"), known
        if old is None:
            old = _same(stored, replaced, keys, "left_semi")
        changes = _differing(old.select(stored.columns), rows, unit)
        if fresh is not None:
            changes = changes.unionByName(fresh.withColumn(CHANGE, F.lit(1)))
        path, written = self._write_folders(f"{name}/changes", changes, part, [CHANGE, PART])
        head = self._heads[name]
        if not written:
            self._commit(name, stored.schema, head.parts, None, mark, seen, changed=head.changed)
            return self.read(name)
        folders = {(r.change, r.part): f"{path}/{CHANGE}={r.change}/{PART}={r.part}" for r in written}
        touched = {p for change, p in folders if change == -1}
        parts = {p: at for p, at in head.parts.items() if p not in touched}
        if touched:
            gone = self._rows(stored.schema, [at for (change, _), at in folders.items() if change == -1])
            parts |= self._write_parts(name, _same(self.read(name, touched.__contains__), gone, unit, "left_anti"), part)
        for (change, p), at in folders.items():
            if change == 1:
                parts[p] = f"{parts[p]},{at}" if p in parts else at
        crowded = [at for at in parts.values() if at.count(",") >= MOST_FOLDERS]
        if crowded:
            parts |= self._write_parts(name, self._rows(stored.schema, ",".join(crowded).split(",")), part)
        self._commit(name, stored.schema, parts, path, mark, seen)
        return self.read(name)

    def confirm(self, name: str, mark: str | None = None, inputs: Sequence[str] = ()) -> None:
        """Note that ``name`` needs no change for its inputs as they are now."""
        head = self._heads[name]
        self._commit(name, T.StructType.fromJson(json.loads(head.schema)), head.parts, None, mark, self._seen(inputs), changed=head.changed)

    def _seen(self, inputs: Sequence[str]) -> dict[str, int]:
        return {i: self.last_change(i) for i in inputs}

    def _new_folder(self, label: str) -> str:
        return f"{label}/{uuid.uuid4().hex[:12]}"

    def _kept(self, label: str, df: DataFrame) -> DataFrame:
        path = self._new_folder(label)
        df.write.option("compression", CODEC).parquet(f"{self.root}/{path}")
        return self._rows(df.schema, [path])

    def _write_parts(self, name: str, df: DataFrame, part: Column) -> dict[str, str]:
        """Write rows to one folder for each part; return the folders by part."""
        path, written = self._write_folders(name, df, part, [PART])
        return {r.part: f"{path}/{PART}={r.part}" for r in written}

    def _write_folders(self, label: str, df: DataFrame, part: Column, by: list[str]) -> tuple[str, list[Row]]:
        """Write rows to one folder for each value of ``by``; return the path and those values.

        Each task writes its own file to every folder it has rows for: gathering a folder's rows first would shuffle all of them.
        """
        path = self._new_folder(label)
        df.withColumn(PART, part).write.partitionBy(*by).option("compression", CODEC).parquet(f"{self.root}/{path}")
        names = T.StructType([T.StructField(c, T.IntegerType() if c == CHANGE else T.StringType()) for c in by])
        return path, self.spark.read.schema(names).parquet(f"{self.root}/{path}").distinct().collect()

    def _commit(self, name: str, schema: T.StructType, parts: dict[str, str], changes: str | None, mark: str | None,
                inputs: dict[str, int], changed: int | None = None) -> None:
        number = 1 + max((c.number for c in self._heads.values()), default=0)
        record = Commit(name, number, changed or number, schema.json(), parts, changes, mark, inputs)
        self.spark.createDataFrame([asdict(record)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(self._log)
        self._heads[name] = record
        if record.changed == number:
            self._changes.setdefault(name, []).append((number, changes))
