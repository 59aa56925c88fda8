"""A warehouse of Parquet tables published by version directory.

Each table lives in <root>/<layer>/<table>/ as numbered version directories v000001, v000002,
... A version is written in full by one Spark job; Spark's committer writes _SUCCESS only when
the job has committed, so readers take the newest version that has it and never see a partial
table. A failed write leaves a directory without _SUCCESS that readers skip. Tables with a time
column are written partitioned by the calendar year of that column (part_year), so a filter on
part_year reads only matching directories.

A table with no version yet reads from its baseline dataset when one is given (for example
the table as left by an earlier system), or is empty with its declared schema. Layers are
databases of the session catalog and tables are views over the current version, repointed after
each publish; views defined over them keep working.

A version may hold only the rows that changed. The table is then the newest whole version before it
with the rows of all later versions put in by load key, so a series of loads writes each row once and
not the whole table for every load. Such a version is committed like any other.

A table may also be bucketed by its load key. Its versions are then written with bucketBy and
registered in the session catalog (re-registered from their folders in a new session), so a
join or anti-join on the key reads the table already partitioned by key and shuffles only the
other side. Rows taken over from the previous version stay in their bucket's task, so
publishing adds no shuffle of the whole table either.

One writer per table is assumed, as with the scheduled jobs this replaces.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.operators.dedupe import first_per_key
from docmart.operators.keyed import without_keys

PART_COL = "part_year"
_VERSION = re.compile(r"^v(\d{6})$")
_CHANGES = "_CHANGES"  # a file of this name marks a version that holds changed rows only


@dataclass(frozen=True)
class TableDef:
    """Declared layout of one warehouse table."""

    layer: str
    name: str
    schema: T.StructType
    time_col: str | None = None  # partition by calendar year of this column
    baseline: str | None = None  # dataset read while the table has no version
    key: str | None = None  # load key; whole versions are bucketed by it when buckets > 0
    buckets: int = 0


@dataclass(frozen=True)
class Changes:
    """Rows to publish that replace those of the same load key, while all others stay. Keys are unique and not NULL."""

    rows: DataFrame


class Warehouse:
    """Versioned Parquet tables under one root folder, grouped in layers."""

    def __init__(self, spark: SparkSession, root: str, view_layers: tuple[str, ...] | None = None):
        """view_layers names the layers exposed as catalog views (None: all of them).

        Registering a view reads the version's Parquet footers, so jobs that only read tables
        through this object can skip it.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.view_layers = view_layers
        self.tables: dict[tuple[str, str], TableDef] = {}
        jvm = spark._jvm
        self._jvm = jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- layout -------------------------------------------------------------------------------

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def define(self, table: TableDef) -> TableDef:
        """Declare a table; an existing table keeps its versions and rows."""
        self.tables[(table.layer, table.name)] = table
        if self._has_view(table):
            self._ensure_layer(table.layer)
            self._register(table)
        return table

    def _has_view(self, table: TableDef) -> bool:
        return self.view_layers is None or table.layer in self.view_layers

    def _ensure_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def versions(self, layer: str, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        base = self._path(self.table_dir(layer, name))
        if not self._fs.exists(base):
            return []
        found = []
        for st in self._fs.listStatus(base):
            m = _VERSION.match(st.getPath().getName())
            if m and st.isDirectory() and self._fs.exists(self._path(f"{st.getPath().toString()}/_SUCCESS")):
                found.append((int(m.group(1)), st.getPath().toString()))
        return [p for _, p in sorted(found)]

    def _next_version_dir(self, layer: str, name: str) -> str:
        base = self._path(self.table_dir(layer, name))
        highest = 0
        if self._fs.exists(base):
            for st in self._fs.listStatus(base):
                m = _VERSION.match(st.getPath().getName())
                if m:
                    highest = max(highest, int(m.group(1)))
        return f"{self.table_dir(layer, name)}/v{highest + 1:06d}"

    def current_version(self, layer: str, name: str) -> str | None:
        v = self.versions(layer, name)
        return v[-1] if v else None

    def superseded(self, layer: str, name: str) -> list[str]:
        """Folders of the versions that may be removed, oldest first: all that the newest does not need, whatever its age.

        A reader that started on one of them needs it until it is done.
        """
        whole, later = self._parts(layer, name)
        return [v for v in self.versions(layer, name) if v != whole and v not in later]

    def _parts(self, layer: str, name: str) -> tuple[str | None, list[str]]:
        """What makes up the current table: the newest whole version, and the versions of changes since, oldest first."""
        later: list[str] = []
        for version in reversed(self.versions(layer, name)):
            if not self.exists(f"{version}/{_CHANGES}"):
                return version, later
            later.insert(0, version)
        return None, later

    def _has_data_files(self, path: str) -> bool:
        it = self._fs.listFiles(self._path(path), True)
        while it.hasNext():
            n = it.next().getPath().getName()
            if not n.startswith(("_", ".")):
                return True
        return False

    # -- small files --------------------------------------------------------------------------

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file in one piece; a file of that name is replaced."""
        out = self._fs.create(self._path(path), True)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def read_texts(self, folder: str) -> dict[str, str]:
        """The small text files of a folder by name; none if it does not exist."""
        if not self.exists(folder):
            return {}
        return {r["path"].rpartition("/")[2]: bytes(r["content"]).decode() for r in
                self.spark.read.format("binaryFile").load(folder).select("path", "content").collect()}

    # -- reading ------------------------------------------------------------------------------

    def read(self, layer: str, name: str, with_partition: bool = False) -> DataFrame:
        """The current contents of a table with its declared columns (and part_year if asked)."""
        t = self.tables[(layer, name)]
        cols = [f.name for f in t.schema.fields]
        version, later = self._parts(layer, name)
        schema = T.StructType(t.schema.fields + [T.StructField(PART_COL, T.IntegerType())]) if t.time_col else t.schema
        if version is not None and t.buckets:
            df = self.spark.table(self._attach_bucketed(t, version))
        elif version is not None:
            df = self.spark.read.schema(schema).parquet(version)
        elif t.baseline is not None:
            df = self.spark.read.parquet(t.baseline).select(*[F.col(f.name).cast(f.dataType) for f in t.schema.fields])
            if t.time_col:
                df = df.withColumn(PART_COL, F.year(t.time_col))
        else:
            df = self.spark.createDataFrame([], t.schema)
            if t.time_col:
                df = df.withColumn(PART_COL, F.lit(None).cast("int"))
        if later:
            number = F.regexp_extract("_metadata.file_path", r"/v(\d{6})/", 1).cast("int")
            changed = self.spark.read.schema(t.schema).option("recursiveFileLookup", "true").parquet(*later)
            changed = changed.select("*", (-number).alias("_newest"))
            if t.time_col:
                changed = changed.withColumn(PART_COL, F.year(t.time_col))
            newest = first_per_key(changed, t.key, "_newest").drop("_newest")
            df = without_keys(df.select(*newest.columns), changed, t.key).unionByName(newest)
        if with_partition and t.time_col:
            return df.select(*cols, PART_COL)
        return df.select(*cols)

    # -- publishing ---------------------------------------------------------------------------

    def publish(self, layer: str, name: str, df: DataFrame | Changes, announce: Callable[[str], None] | None = None) -> str:
        """Write df as the next version and make it current. Returns its folder.

        df is the whole table, or the Changes to it. The rows are written once; if the job fails, the previous version stays current. announce is
        called with the folder before anything is written to it.
        """
        t = self.tables[(layer, name)]
        changes = isinstance(df, Changes)
        out = (df.rows if changes else df).select(*[F.col(f.name).cast(f.dataType) for f in t.schema.fields])
        target = self._next_version_dir(layer, name)
        if announce is not None:
            announce(target)
        if t.time_col:
            out = out.withColumn(PART_COL, F.year(t.time_col))
        writer = out.write.partitionBy(PART_COL) if t.time_col else out.write
        if changes:
            self.write_text(f"{target}/{_CHANGES}", "")
            writer.mode("append").parquet(target)
        elif t.buckets:
            self._ensure_layer(t.layer)
            writer = writer.bucketBy(t.buckets, t.key).sortBy(t.key)
            writer.option("path", target).saveAsTable(self._version_table(t, target))
        else:
            writer.parquet(target)
        if self._has_view(t):
            self._register(t)
        return target

    def _version_table(self, t: TableDef, version: str) -> str:
        """Catalog name of a bucketed version, unique to the warehouse folder holding it."""
        folder, number = version.rstrip("/").rsplit("/", 1)
        tag = hashlib.md5(folder.encode()).hexdigest()[:10]
        return f"`{t.layer}`.`{t.name}__{tag}_{number}`"

    def _attach_bucketed(self, t: TableDef, version: str) -> str:
        """The catalog name of a bucketed version, registering it from its folder if needed."""
        name = self._version_table(t, version)
        if not self.spark.catalog.tableExists(name.replace("`", "")):
            self._ensure_layer(t.layer)
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in t.schema.fields)
            partitioned = ""
            if t.time_col:
                cols += f", `{PART_COL}` int"
                partitioned = f"PARTITIONED BY (`{PART_COL}`)"
            self.spark.sql(
                f"CREATE TABLE {name} ({cols}) USING parquet {partitioned} "
                f"CLUSTERED BY (`{t.key}`) SORTED BY (`{t.key}`) INTO {t.buckets} BUCKETS "
                f"LOCATION '{version}'"
            )
            if t.time_col:
                self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return name

    def _register(self, t: TableDef) -> None:
        version, later = self._parts(t.layer, t.name)
        source = version if version is not None else t.baseline
        cols = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in t.schema.fields)
        if version is not None and t.buckets:
            body = f"SELECT {cols} FROM {self._attach_bucketed(t, version)}"
        elif source is not None and self._has_data_files(source):
            body = f"SELECT {cols} FROM parquet.`{source}`"
        else:
            nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in t.schema.fields)
            body = f"SELECT {nulls} WHERE false"
        if later:
            files = f"{self.table_dir(t.layer, t.name)}/{{{','.join(v.rpartition('/')[2] for v in later)}}}"
            newest = (
                f"SELECT max_by(struct({cols}), _metadata.file_path) AS content FROM parquet.`{files}` "
                f"WITH (recursiveFileLookup = true) GROUP BY `{t.key}`"
            )
            changed = f"SELECT content.* FROM ({newest})"
            body = f"SELECT * FROM ({body}) AS old LEFT ANTI JOIN ({changed}) AS new ON old.`{t.key}` = new.`{t.key}` UNION ALL {changed}"
        self.spark.sql(f"CREATE OR REPLACE VIEW `{t.layer}`.`{t.name}` AS {body}")
