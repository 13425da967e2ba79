"""Where the pipeline keeps its tables, and how it replaces them.

Layout under one root folder (a shared file system or object store):

* ``raw/``            the raw flights table: one Parquet folder per load, split by
                      load period (``year=``/``month=``).
* ``lake/``           landed records, one folder per period
                      (``year=YYYY/month=MM``, zero padded), newest delivery wins.
* ``tables/<name>/``  marts, dimensions and report tables, one folder per write.
* ``commits/``        which of these folders, and which months in them, are in
                      force, see ``commits.CommitLog``.
* ``logs/``           load log and quality-check results, appended.
* ``stage/``          intermediate results written once and read back, to
                      cut lineage and avoid recomputation.

Folders are written completely before a commit puts them in force, and never
changed after.  So a job that stops midway leaves the old rows, readers see one
state of all tables, and an upsert leaves the folders of other months alone.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.plans.commits import CommitLog
from tarmac.schemas import RAW_COLUMNS, RAW_SCHEMA


class Conflict(RuntimeError):
    """Another writer has replaced rows that this change was computed from."""


def _period(prefix: str = "") -> Column:
    """Load period as text, such as ``2023/5``."""
    return F.concat_ws("/", f"{prefix}year", f"{prefix}month")


def _key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def null_counts(columns: list[str]) -> Column:
    """Aggregate: how many nulls each of ``columns`` has."""
    return F.struct(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def _write(df: DataFrame, folder: str, partition_by: list[str] | None = None, **figures: Column) -> dict:
    """Store ``df`` in a new folder and describe it: the folder, its rows and ``figures``, all observed while writing."""
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in figures.items()]).write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
    found = {k: v.asDict() if isinstance(v, Row) else sorted(v) if isinstance(v, list) else v for k, v in seen.get.items()}
    return {"folder": folder.rsplit("/", 1)[1], "whole": True, **found}


def _without(parts: list[dict], keys: set[str]) -> list[dict]:
    """``parts`` after the rows of ``keys`` went out of force."""
    left = [p if keys.isdisjoint(p["keys"]) else {**p, "keys": sorted(set(p["keys"]) - keys), "whole": False} for p in parts]
    return [p for p in left if p["keys"] or p["whole"]]


class Warehouse:
    """Tables of one pipeline deployment under ``root``."""

    def __init__(self, spark: SparkSession, root: str, raw_path: str | None = None):
        """``raw_path`` names raw flights kept elsewhere.  They are read in
        place and never written; what this warehouse loads is added to them."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._given_path = raw_path
        self._commits = CommitLog(spark, f"{self.root}/commits")
        self._staged: list[str] = []

    # -- locations ---------------------------------------------------------
    @property
    def loads_path(self) -> str:
        return f"{self.root}/raw"

    @property
    def lake_path(self) -> str:
        return f"{self.root}/lake"

    def log_path(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def stage_path(self, label: str) -> str:
        return f"{self.root}/stage/{label}-{uuid.uuid4().hex[:12]}"

    def state(self) -> dict:
        """What is in force now; pass it to several reads so that they agree."""
        return self._commits.latest()

    # -- raw flights -------------------------------------------------------
    def raw(self, state: dict | None = None) -> DataFrame:
        """The raw flights table as it stands now, or in ``state`` (30 columns)."""
        state = state or self.state()
        loaded = self.loads(state).select(*RAW_COLUMNS)
        if self._given_path is None:
            return loaded
        given = self.spark.read.schema(RAW_SCHEMA).parquet(self._given_path).select(*RAW_COLUMNS)
        if replaced := state.get("replaced"):
            given = given.where(~_period().isin(replaced))
        return given.unionAll(loaded)

    def loads(self, state: dict | None = None) -> DataFrame:
        """Rows that this warehouse has loaded, with the ``path`` of their file and their ``load_id``."""
        parts = [p for p in (state or self.state()).get("raw", []) if p["rows"]]
        if not parts:
            return self.spark.createDataFrame([], LOADS_SCHEMA)
        rows = self.spark.read.schema(LOADS_SCHEMA).option("basePath", self.loads_path).parquet(
            *[f"{self.loads_path}/{p['folder']}" for p in parts])
        split = [p for p in parts if not p["whole"]]
        if split:  # a filter on folder names, which spares the files of replaced periods
            load = F.concat(F.lit("load_id="), "load_id")
            kept = [f"{p['folder']}/{k}" for p in split for k in p["keys"]]
            rows = rows.where(~load.isin([p["folder"] for p in split]) | F.concat_ws("/", load, _period()).isin(kept))
        return rows

    def raw_sql(self) -> str:
        """SQL text of the raw table that looks up the loads in force whenever it is read."""
        columns = ", ".join(RAW_COLUMNS)
        # SQL takes the columns of a folder from its files, so there must be one.
        no_rows = self.spark.createDataFrame([], LOADS_SCHEMA).drop("year", "month", "load_id")
        no_rows.write.mode("ignore").parquet(f"{self.loads_path}/load_id=none/year=0/month=0")
        self._commits.commit(lambda state: None)
        latest = (f"(SELECT max_by(s, s.version) AS s FROM (SELECT from_json(value, 'version bigint, replaced array<string>, "
                  f"raw array<struct<folder:string,keys:array<string>>>') AS s FROM text.`{self._commits.folder}`))")
        loaded = (f"SELECT {columns} FROM parquet.`{self.loads_path}` WHERE concat('load_id=', load_id, '/', year, '/', month) IN "
                  f"(SELECT concat(p.folder, '/', k) FROM (SELECT explode(s.raw) AS p FROM {latest}) LATERAL VIEW explode(p.keys) AS k)")
        if self._given_path is None:
            return loaded
        return (f"SELECT {columns} FROM parquet.`{self._given_path}` g LEFT ANTI JOIN (SELECT explode(s.replaced) AS period "
                f"FROM {latest}) r ON concat(g.year, '/', g.month) = r.period UNION ALL {loaded}")

    def create_raw(self, rows: DataFrame | None = None) -> None:
        """Create the raw table, empty or holding ``rows`` (e.g. an existing
        raw table brought under this warehouse)."""
        self.append_raw(self.spark.createDataFrame([], RAW_SCHEMA) if rows is None else rows, "created")

    def _write_load(self, rows: DataFrame) -> dict:
        path = F.col("path") if "path" in rows.columns else F.lit(None).cast("string")
        return _write(rows.select(path.alias("path"), *RAW_COLUMNS), f"{self.loads_path}/load_id=l{uuid.uuid4().hex}",
                      ["year", "month"], keys=F.collect_set(_period()), files=F.collect_set("path"))

    def loads_of(self, job: str | int) -> DataFrame:
        """Rows that ``job`` has loaded, as ``loads`` gives them."""
        state = self.state()
        return self.loads({**state, "raw": [p for p in state.get("raw", []) if p.get("job") == str(job)]})

    def loaded_files(self, job: str | int) -> list[str]:
        """Files that ``job`` has loaded so far."""
        return sorted({f for p in self.state().get("raw", []) if p.get("job") == str(job) for f in p["files"]})

    def append_raw(self, rows: DataFrame, job: str | int | None = None) -> int:
        """Append rows (30 raw columns and the ``path`` of their file, if any); returns how many.

        Nothing is deduplicated, but a ``job`` loads each file once: run again
        under the same name, it passes over what it has loaded before.
        """
        if job is not None and "path" in rows.columns and (done := self.loaded_files(job)):
            files = F.broadcast(self.spark.createDataFrame([(f,) for f in done], "path string"))
            rows = rows.join(files, "path", "left_anti")
        part = {**self._write_load(rows), "job": None if job is None else str(job)}

        def add(state: dict) -> None:
            state.setdefault("raw", []).append(part)
        self._commits.commit(add)
        return part["rows"]

    def replace_raw_period(self, rows: DataFrame, year: int, month: int) -> None:
        """Make ``rows`` the raw rows of one load period, also if there are none."""
        part, period = self._write_load(rows), f"{year}/{month}"
        if set(part["keys"]) - {period}:
            raise ValueError(f"rows of other periods than {period}")

        def swap(state: dict) -> None:
            state["raw"] = [*_without(state.get("raw", []), {period}), part]
            state["replaced"] = sorted({*state.get("replaced", []), period})
        self._commits.commit(swap)

    # -- staged intermediates ---------------------------------------------
    def materialize(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to the stage area and read it back.

        Later actions read the stored copy instead of recomputing its
        lineage, and lost executors cost a re-read rather than a recompute.
        """
        path = self.stage_path(label)
        self._staged.append(path)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def materialize_checked(self, df: DataFrame, label: str, columns: list[str]) -> tuple[DataFrame, dict[str, int]]:
        """``materialize``, and how many nulls it has met in each of ``columns``."""
        seen = Observation()
        return self.materialize(df.observe(seen, null_counts(columns).alias("nulls")), label), seen.get["nulls"].asDict()

    def drop_staged(self) -> None:
        """Delete what this object has staged; frames read from it can't be used any more."""
        while self._staged:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._staged.pop())
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    # -- replaceable tables ------------------------------------------------
    def replace_table(self, name: str, df: DataFrame, key: str | None = None) -> None:
        """Store ``df`` as the contents of table ``name``, see ``replace_tables``."""
        self.replace_tables({name: df}, key)

    def replace_tables(self, tables: dict[str, DataFrame], key: str | None = None,
                       months: dict[str, list] | None = None, base: dict | None = None) -> None:
        """Store new contents of some tables and put them in force together.

        ``key`` names the column of dates by which rows can be replaced later.
        With ``months``, only the rows of these dates, by table, give way, and
        ``tables`` hold their new rows; the folders of all others stay.
        ``base`` is the state that the new rows were computed from: if the rows
        that they replace have changed since, ``Conflict`` is raised.
        """
        written = {}
        for name, df in tables.items():
            figures = {"nulls": null_counts(df.columns)} | ({} if key is None else {"keys": F.collect_set(_key(key))})
            written[name] = {**_write(df, f"{self.root}/tables/{name}/v{uuid.uuid4().hex}", **figures), "key": key}
        gone = {name: {"" if m is None else str(m) for m in values} for name, values in (months or {}).items()}

        def held(state: dict, name: str) -> list:
            parts = state.get("tables", {}).get(name, {}).get("parts", [])
            return sorted((k, p["folder"]) for p in parts for k in p.get("keys", [""]) if name not in gone or k in gone[name])

        def swap(state: dict) -> None:
            if base is not None and any(held(state, name) != held(base, name) for name in tables):
                raise Conflict(", ".join(tables))
            known = state.setdefault("tables", {})
            for name, df in tables.items():
                kept = _without(known[name]["parts"], gone[name]) if name in gone else []
                known[name] = {"schema": df.schema.json(), "parts": [*kept, written[name]]}
        self._commits.commit(swap)

    def _parts(self, name: str, state: dict | None) -> tuple[T.StructType, list[dict]]:
        table = (state or self.state()).get("tables", {}).get(name)
        if table is None:
            raise LookupError(f"no table {name} under {self.root}")
        return T.StructType.fromJson(json.loads(table["schema"])), table["parts"]

    def folders(self, name: str) -> list[str]:
        """Folders that hold the rows of table ``name``."""
        return [f"{self.root}/tables/{name}/{p['folder']}" for p in self._parts(name, None)[1]]

    def rows(self, name: str) -> int:
        """Rows of table ``name``, as counted when they were written if none were replaced since."""
        parts = self._parts(name, None)[1]
        return sum(p["rows"] for p in parts) if all(p["whole"] for p in parts) else self.table(name).count()

    def nulls(self, name: str) -> dict[str, int]:
        """Nulls in each column of table ``name``, likewise."""
        schema, parts = self._parts(name, None)
        if all(p["whole"] for p in parts):
            return {c: sum(p["nulls"][c] for p in parts) for c in schema.names}
        return self.table(name).select(null_counts(schema.names).alias("n")).first()["n"].asDict()

    def table(self, name: str, state: dict | None = None) -> DataFrame:
        """Contents of table ``name`` now, or in ``state``."""
        schema, parts = self._parts(name, state)
        whole = [p for p in parts if p["whole"]]
        read = self.spark.read.schema(schema)
        frames = [read.parquet(*[f"{self.root}/tables/{name}/{p['folder']}" for p in whole])] if whole else []
        frames += [read.parquet(f"{self.root}/tables/{name}/{p['folder']}").where(_key(p["key"]).isin(p["keys"]))
                   for p in parts if not p["whole"]]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionAll(frame)
        return out

    # -- folders no longer needed ------------------------------------------
    def unused_folders(self, keep_seconds: float) -> list[str]:
        """Folders of loads, tables and stages that no state of the last ``keep_seconds`` needs, and that are older.

        They can be deleted once no reader is at work that began before then.
        """
        horizon = time.time() - keep_seconds
        used = set()
        for state in self._commits.since(horizon):
            used |= {f"raw/{p['folder']}" for p in state.get("raw", [])}
            used |= {f"tables/{name}/{p['folder']}" for name, t in state.get("tables", {}).items() for p in t["parts"]}
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = pattern(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = []
        for places in ("raw/load_id=l*", "tables/*/v*", "stage/*"):
            for status in fs.globStatus(pattern(f"{self.root}/{places}")) or []:
                depth = places.count("/") + 1
                name = "/".join(status.getPath().toString().split("/")[-depth:])
                if name not in used and status.getModificationTime() / 1000 < horizon:
                    found.append(f"{self.root}/{name}")
        return sorted(found)

    # -- logs --------------------------------------------------------------
    def append_log(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.log_path(name))

    def read_log(self, name: str, schema: T.StructType | str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.log_path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)


LOADS_SCHEMA = T.StructType([T.StructField("path", T.StringType()), *RAW_SCHEMA.fields, T.StructField("load_id", T.StringType())])

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])
