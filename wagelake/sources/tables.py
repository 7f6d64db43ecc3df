"""Table I/O: CSV and columnar reads, guarded overwrites, schema merge and publishing.

Paths and formats are arguments.  Parquet is the default format; any format
Spark has a connector for (``delta`` with its jars, for instance) can be
passed through ``fmt``.  Jobs keep their intermediate and output folders under
one shared root: the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster names storage every executor can reach.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Marker that no field holds, so that only empty unquoted fields read as NULL.
NO_NULL_TEXT = "\u0000"
# The view that holds the SQL behind every published name of its database.
VERSIONS = "table_versions"
_naming = Lock()


class SelfOverwriteError(ValueError):
    """A write would replace files that the written plan itself reads."""


class SchemaConflictError(ValueError):
    """A write would change the type of a column the existing table has."""


def shared_root(spark: SparkSession) -> str:
    """Folder for job outputs and lineage cuts, reachable from every executor.

    Uses the session's checkpoint folder.  Only where the session names none
    and runs in one process (a local master) a folder under the warehouse is
    set as the checkpoint folder; a cluster without one is an error, since its
    executors would write to their own disks.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not re.match(r"local(\[|$)", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_wagelake_checkpoints"
        # DataFrame.checkpoint() needs the folder set on the context as well.
        sc.setCheckpointDir(base)
        root = sc.getCheckpointDir() or base
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/wagelake/{name}-{uuid.uuid4().hex}"


def land(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a new folder under the shared root and read it back.

    Cuts the lineage: a lost executor costs the tasks that read the result,
    never the work behind it, and later plans see the true size.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from parallel driver threads and return their results.

    Spark schedules jobs from several threads side by side, so independent
    writes share the cluster instead of queueing one after another; a small
    write no longer leaves most executors idle.  The first failure is raised.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read a path-addressed table; with ``schema`` the stored columns are read under it."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType,
                  multi_line: bool = False) -> DataFrame:
    """Read CSV with a header under a declared schema, never an inferred one.

    Quotes inside fields are doubled (``escape='"'``), the text ``NA`` stays
    text (it is a country code), and an empty unquoted field is NULL while a
    quoted empty string stays empty: no text is declared the NULL marker
    (``nullValue`` is a control character that text fields do not hold), so
    only a field with nothing in it reads as NULL.  ``multi_line`` reads fields with line
    breaks but stops Spark from splitting a file across tasks.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NO_NULL_TEXT)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV with a header, inferring column types from the data.

    Inference scans the data once more before the job and drifts with the
    data: once an integer column holds an empty field, a CSV rewritten by
    another tool carries ``100.0`` and the column infers as double.  Jobs use
    ``read_csv_text`` with a declared schema instead; this reader is for
    exploring unknown files.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", NO_NULL_TEXT)
        .csv(path)
    )


def catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Open a published table lazily by name."""
    db = database or catalog_database(spark)
    return spark.table(f"`{db}`.`{name}`")


def read_optional_csv(spark: SparkSession, path: str, schema: T.StructType,
                      multi_line: bool = False) -> DataFrame:
    """Read the CSV if the path exists, else an empty table with the schema."""
    try:
        df = read_csv_text(spark, path, schema, multi_line)
        df.schema  # resolve now so that a missing path raises here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _normalized(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def refuse_own_input(df: DataFrame, target: str) -> None:
    """Raise when ``target`` holds any file that ``df`` reads.

    Overwriting a folder that the same plan reads deletes the input before it
    is read; Spark would fail half-way and leave the data lost.
    """
    t = _normalized(target)
    for f in df.inputFiles():
        p = _normalized(f)
        if p == t or p.startswith(t + "/"):
            raise SelfOverwriteError(f"refusing to write {target}: the job reads {f}")


def write_csv(df: DataFrame, path: str) -> str:
    """Write CSV with a header to a new folder, quoting as the reader expects.

    Every field is quoted only when needed; a NULL is written as an empty
    unquoted field and an empty string as ``""``, so both survive a round trip.
    Refuses a target that holds the job's own input.
    """
    refuse_own_input(df, path)
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def _existing_schema(spark: SparkSession, path: str, fmt: str) -> T.StructType | None:
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merged_with(df: DataFrame, old: T.StructType, table: str) -> DataFrame:
    """``df`` with the columns of a table that it replaces: those it lacks as NULL, its new ones at the end.

    A column whose type would change is refused.
    """
    new_fields = {f.name: f for f in df.schema.fields}
    for f in old.fields:
        g = new_fields.get(f.name)
        if g is not None and g.dataType != f.dataType:
            raise SchemaConflictError(
                f"column {f.name} is {f.dataType.simpleString()} in {table}, "
                f"the write has {g.dataType.simpleString()}"
            )
    kept = [F.col(f.name) if f.name in new_fields else F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields]
    return df.select(*kept, *[F.col(n) for n in new_fields if n not in old.fieldNames()])


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", merge_schema: bool = True,
                    partition_by: Iterable[str] | None = None) -> DataFrame:
    """Replace all rows of a path-addressed table in place, merging schemas as ``merged_with`` does.

    Formats without transactions lose the old rows if the write fails half-way;
    ``publish_table`` keeps them readable.  The written table is returned,
    read back from ``path``.
    """
    spark = df.sparkSession
    refuse_own_input(df, path)
    old = _existing_schema(spark, path, fmt) if merge_schema else None
    writer = (df if old is None else merged_with(df, old, path)).write.format(fmt).mode("overwrite")
    if fmt == "delta" and merge_schema:
        writer = writer.option("mergeSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).load(path)


def catalog_database(spark: SparkSession, name: str = "wagelake") -> str:
    """The catalog database that holds published tables, created on first use.

    A new database gets its own fresh folder under the shared root, so that
    managed tables never land on files left by another session.
    """
    if not spark.catalog.databaseExists(name):
        location = run_folder(spark, f"catalog-{name}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def stored_rows(path: str, fmt: str = "parquet") -> str:
    """SQL for all rows of the table stored at ``path``."""
    return f"SELECT * FROM {fmt}.`{path.replace('`', '``')}`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _versions(spark: SparkSession, db: str) -> dict[str, str]:
    """The SQL behind every published name, read in one step."""
    if not spark.catalog.tableExists(f"{db}.{VERSIONS}"):
        return {}
    return {r[0]: r[1] for r in spark.table(f"`{db}`.`{VERSIONS}`").collect()}


def name_tables(spark: SparkSession, rows: dict[str, str], database: str | None = None) -> None:
    """Point catalog names at stored rows, given as SQL; no data is copied or removed.

    Each name is a view that is replaced in one catalog step, so a reader finds
    it at all times.  Before that the view ``VERSIONS`` takes all the names at
    once: ``snapshot`` reads it and never meets a mix of old and new tables.
    Jobs of one application take turns; one application publishes to a database at a time.
    """
    db = database or catalog_database(spark)
    with _naming:
        known = ", ".join(f"({_text(name)}, {_text(sql)})" for name, sql in {**_versions(spark, db), **rows}.items())
        spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{VERSIONS}` AS SELECT * FROM VALUES {known} AS t(name, `rows`)")
        for name, sql in rows.items():
            if spark.catalog.tableExists(f"{db}.{name}") and spark.catalog.getTable(f"{db}.{name}").tableType != "VIEW":
                spark.sql(f"DROP TABLE `{db}`.`{name}`")
            spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {sql}")


def snapshot(spark: SparkSession, names: Iterable[str], database: str | None = None) -> dict[str, DataFrame]:
    """Open several published tables as they stood together at one moment.

    A later publish writes elsewhere, so it changes none of them.
    """
    found = _versions(spark, database or catalog_database(spark))
    return {name: spark.sql(found[name]) for name in names}


def publish_tables(tables: dict[str, DataFrame], database: str | None = None,
                   merge_schema: bool = False) -> dict[str, DataFrame]:
    """Store results as catalog tables under their names, replacing earlier versions, all or none.

    With ``merge_schema`` the columns of those versions are kept, see
    ``merged_with``.  All schemas are checked before anything is written, and all
    rows are written, each table to a new folder of its own, before any name
    moves.  So a refused or failed write leaves every old table in place, and a
    reader of an earlier version keeps reading intact files.  Returns the stored rows.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    db = database or catalog_database(spark)
    if merge_schema:
        tables = {name: merged_with(df, spark.table(f"`{db}`.`{name}`").schema, name)
                  if spark.catalog.tableExists(f"{db}.{name}") else df for name, df in tables.items()}
    paths = {name: run_folder(spark, f"table-{db}-{name}") for name in tables}
    run_together({name: (lambda df=df, name=name: df.write.parquet(paths[name])) for name, df in tables.items()})
    name_tables(spark, {name: stored_rows(path) for name, path in paths.items()}, db)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def publish_table(df: DataFrame, name: str, database: str | None = None, merge_schema: bool = False) -> DataFrame:
    """Store one result as a catalog table, see ``publish_tables``."""
    return publish_tables({name: df}, database, merge_schema)[name]


def load_snapshot(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                  database: str | None = None) -> DataFrame:
    """Copy a stored table into a catalog table of the given name, replacing it."""
    return publish_table(read_table(spark, path, fmt), name, database)


def register_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                   database: str | None = None) -> DataFrame:
    """Name the table stored at ``path`` in the catalog, see ``name_tables``."""
    db = database or catalog_database(spark)
    name_tables(spark, {name: stored_rows(path, fmt)}, db)
    return spark.table(f"`{db}`.`{name}`")


def audit_tables(spark: SparkSession, names: Iterable[str], database: str | None = None) -> DataFrame:
    """List stored catalog tables among ``names`` with the number of rows each holds.

    The counts are taken when the audit runs and returned as a small table of
    their own, so the listing stays what was stored then even if a later job
    replaces one of the tables.
    """
    db = database or catalog_database(spark)
    stored = {t.name for t in spark.catalog.listTables(db)}
    parts = [
        spark.table(f"`{db}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
        if n in stored
    ]
    schema = "table_name string, row_count bigint"
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return spark.createDataFrame([tuple(r) for r in out.collect()], schema)
