"""Writers of the lake.

Every writer is one distributed Spark write.  Folders use ``key=value``
partition names, so readers prune partitions from filters.  Nothing here
deletes files: overwrites go through Spark's commit protocol on folders the
job itself targets (dynamic partition overwrite replaces only the partitions
present in the written data).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from snaplake.functions.classes import utc_date, utc_wall_clock
from snaplake.schemas import RESPONSE_SCHEMA
from snaplake.sinks.many_folders import write_many_folders

RAW_PARTITION = "fetch_date"
RAW_SCHEMA = T.StructType(RESPONSE_SCHEMA.fields + [T.StructField(RAW_PARTITION, T.DateType())])

# CSV dialect of staged files: RFC-4180 quoting (quotes doubled), NULL as an
# empty field, spaces kept, timestamps with microseconds and offset.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop path and its file system (any scheme the cluster supports)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file-system path exists."""
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def read_parquet_if_exists(spark: SparkSession, path: str, schema=None, merge: bool = False):
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if merge:
        reader = reader.option("mergeSchema", "true")
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):  # a folder without files
            raise
        return None


def read_declared(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table folder under its declared schema; no rows where nothing was written yet."""
    empty = spark.createDataFrame([], schema)
    # Spark puts partition columns last, whatever the schema says.
    return spark.read.schema(schema).parquet(path).select(*empty.columns) if path_exists(spark, path) else empty


# ------------------------------------------------------------------- loads

LOAD_PARTITION = "load_batch"


def load_folder(table_dir: str, load: int) -> str:
    """The part of a table that one load writes.  Writing it again replaces it."""
    return f"{table_dir}/{LOAD_PARTITION}={load}"


def next_load(spark: SparkSession, ledger_dir: str) -> int:
    """The number of the load to do now, from 1.

    A load ends by writing its folder of the ledger.  One that was interrupted
    before has no finished folder there, so the next attempt gets its number and
    replaces whatever it wrote elsewhere.
    """
    p, fs = hadoop_path(spark, ledger_dir)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    last = max((int(name.split("=")[1]) for name in names if name.startswith(f"{LOAD_PARTITION}=")), default=0)
    return last + path_exists(spark, f"{load_folder(ledger_dir, last)}/_SUCCESS") if last else 1


# ---------------------------------------------------------------- raw zone

def land_raw(spark: SparkSession, responses: DataFrame, raw_dir: str) -> DataFrame:
    """Store responses verbatim in the raw zone, partitioned by UTC fetch date.

    Copies of a response collapse to one, and a response already landed is not
    written again.  Copies share their fetch time, so deduplicating on
    ``(fetch_date, response_id)`` is the same as on ``response_id`` and leaves
    the rows partitioned on the anti join's keys.  Only the days present in the
    new rows are read from the zone (partition pruning), so landing cost does
    not grow with the zone's history.  Returns the raw zone read back.
    """
    rows = (responses.select(*RESPONSE_SCHEMA.fieldNames())
            .withColumn(RAW_PARTITION, utc_date("fetched_at"))
            .dropDuplicates([RAW_PARTITION, "response_id"]))
    existing = read_parquet_if_exists(spark, raw_dir, RAW_SCHEMA)
    if existing is not None:
        days = [r[0] for r in rows.select(RAW_PARTITION).distinct().collect()]
        landed = existing.filter(F.col(RAW_PARTITION).isin(days)).select(RAW_PARTITION, "response_id")
        rows = rows.join(landed, [RAW_PARTITION, "response_id"], "left_anti")
    # rebalance: adaptive execution splits a heavy day over several files and
    # merges light days, instead of one task (and one file) per day.
    (rows.hint("rebalance", RAW_PARTITION)
     .write.mode("append").partitionBy(RAW_PARTITION).parquet(raw_dir))
    return read_raw(spark, raw_dir)


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw zone under its declared schema (partition values typed as dates)."""
    return spark.read.schema(RAW_SCHEMA).parquet(raw_dir)


# ---------------------------------------------------------- staged batches

def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a batch as Parquet (no index column, schema as is) and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, *, keep_empty: bool = False) -> None:
    """Write a batch as header-bearing RFC-4180 CSV.  ``keep_empty`` writes empty
    texts in quotes, so that they differ from NULL."""
    options = dict(CSV_OPTIONS, emptyValue='""') if keep_empty else CSV_OPTIONS
    df.write.mode("errorifexists").options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, *, fail_fast: bool = True,
             keep_empty: bool = False) -> DataFrame:
    """Read staged CSV by position under a declared schema, skipping the header.
    ``keep_empty`` reads quoted empty fields as empty texts instead of NULL."""
    # Spark's reader takes an empty text for NULL, so it gets a new word that no field can hold.
    empty = uuid.uuid4().hex if keep_empty else ""
    opts = dict(CSV_OPTIONS, mode="FAILFAST" if fail_fast else "PERMISSIVE",
                enforceSchema="true", emptyValue=empty)
    rows = spark.read.schema(schema).options(**opts).csv(path)
    if not keep_empty:
        return rows
    texts = [f.name for f in schema.fields if f.dataType == T.StringType()]
    return rows.withColumns({c: F.when(F.col(c) == empty, "").otherwise(F.col(c)) for c in texts})


# ------------------------------------------------------------- history tables

def append(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a history table folder, creating it when absent.  No
    deduplication: appending the same rows again adds them again."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(table_dir)


def read_table_dir(spark: SparkSession, table_dir: str, columns: list[str] | None = None,
                   merge: bool = False) -> DataFrame:
    reader = spark.read.option("mergeSchema", "true") if merge else spark.read
    df = reader.parquet(table_dir)
    return df.select(*columns) if columns else df


def write_partitioned_clustered(df: DataFrame, table_dir: str, date_col: str,
                                cluster_cols: list[str], mode: str = "append") -> None:
    """Write partitioned by day, each day's files sorted by the cluster columns.

    ``rebalance`` lets adaptive execution split a heavy day over several tasks
    and merge light ones, so file sizes stay even; sorting within partitions
    (day first) makes each task write one day at a time, sorted, which keeps
    Parquet min/max statistics tight for data skipping.
    """
    (df.hint("rebalance", date_col)
     .sortWithinPartitions(date_col, *cluster_cols)
     .write.mode(mode).partitionBy(date_col).parquet(table_dir))


def overwrite_partitions(df: DataFrame, table_dir: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(table_dir))


class SchemaChangeError(ValueError):
    """An append would change the type of an existing column."""


# Folder, inside a table folder, of its recorded column types.  Names starting
# with "_" are ignored by Spark's file readers.
COLUMN_TYPES = "_column_types"


def save_column_types(spark: SparkSession, types_dir: str, version: int, types: dict[str, str]) -> None:
    """Record a table's column types as of ``version`` (one small JSON file per
    version; only a rerun of the same version rewrites it)."""
    import json

    p, fs = hadoop_path(spark, f"{types_dir}/{version:020d}.json")
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(types, sort_keys=True).encode("utf-8")))
    finally:
        out.close()


def latest_column_types(spark: SparkSession, types_dir: str, before: int | None = None) -> dict[str, str] | None:
    """The latest recorded column types (before version ``before`` if given),
    or None when none were recorded."""
    import json

    p, fs = hadoop_path(spark, types_dir)
    if not fs.exists(p):
        return None
    versions = sorted(int(s.getPath().getName().split(".")[0]) for s in fs.listStatus(p)
                      if s.getPath().getName().endswith(".json"))
    versions = [v for v in versions if before is None or v < before]
    if not versions:
        return None
    stream = fs.open(spark._jvm.org.apache.hadoop.fs.Path(f"{types_dir}/{versions[-1]:020d}.json"))
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def table_column_types(spark: SparkSession, table_dir: str, types_dir: str | None = None,
                       before: int | None = None, ignore: tuple[str, ...] = ()) -> dict[str, str]:
    """Column types of a table: the recorded ones, else (a table written
    without records) its merged Parquet schema, read once; empty when the
    table does not exist."""
    recorded = latest_column_types(spark, types_dir or f"{table_dir}/{COLUMN_TYPES}", before)
    if recorded is not None:
        return recorded
    current = read_parquet_if_exists(spark, table_dir, merge=True)
    if current is None:
        return {}
    return {f.name: f.dataType.simpleString() for f in current.schema.fields if f.name not in ignore}


def check_column_types(have: dict[str, str], df: DataFrame) -> dict[str, str]:
    """Raise when ``df`` would change a column's type; return the widened types."""
    new = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    changed = [(c, have[c], t) for c, t in new.items() if c in have and have[c] != t]
    if changed:
        raise SchemaChangeError(f"column types would change: {changed}")
    return {**have, **new}


def append_evolving(spark: SparkSession, df: DataFrame, table_dir: str, load: int | None = None) -> None:
    """Append a batch whose columns may differ from the table's.

    New columns become nullable columns of the table (earlier rows read NULL);
    columns the batch lacks read NULL for its rows; a column whose type would
    change is an error.  The table's column types are recorded with each
    append, so the check reads one small file rather than every Parquet
    footer.  Readers use Parquet schema merging (:func:`read_table_dir` with
    ``merge=True``).  With ``load`` the batch becomes the table's partition of
    that load and replaces what an interrupted attempt left there.
    """
    import time

    types = check_column_types(table_column_types(spark, table_dir, ignore=(LOAD_PARTITION,)), df)
    if load is None:
        df.write.mode("append").parquet(table_dir)
    else:
        df.write.mode("overwrite").parquet(load_folder(table_dir, load))
    save_column_types(spark, f"{table_dir}/{COLUMN_TYPES}", time.time_ns() // 1000, types)


def rewrite_table(spark: SparkSession, df: DataFrame, table_name: str, version_dir: str) -> DataFrame:
    """Replace a catalog table's contents atomically.

    The new contents are written to a fresh folder first; only then does the
    table switch to that folder, in one catalog operation, so readers see
    either the old or the new contents, never a mix.  The old folder is left
    in place for readers still using it.
    """
    df.write.mode("errorifexists").parquet(version_dir)
    if spark.catalog.tableExists(table_name):
        spark.sql(f"ALTER TABLE {table_name} SET LOCATION '{version_dir}'")
        spark.sql(f"REFRESH TABLE {table_name}")
    else:
        spark.sql(f"CREATE TABLE {table_name} USING parquet LOCATION '{version_dir}'")
    return spark.table(table_name)


# ------------------------------------------------------------ lake layouts

def write_by_asset_day(responses: DataFrame, out_dir: str) -> None:
    """File per-asset responses under ``request_key/year/month/day`` folders of
    the UTC fetch date.  A heavy asset is split over several files by
    adaptive rebalancing instead of one task."""
    wall = utc_wall_clock("fetched_at")
    rows = responses.withColumns({
        "year": F.date_format(wall, "yyyy"),
        "month": F.date_format(wall, "MM"),
        "day": F.date_format(wall, "dd"),
    })
    write_many_folders(rows, out_dir, ["request_key", "year", "month", "day"])


def write_by_run(responses: DataFrame, runs: DataFrame, out_dir: str) -> None:
    """File bulk responses under ``run_date/run_ts`` folders of their run's
    logical time.  Dynamic partition overwrite makes a rerun replace exactly its
    own folder."""
    wall = utc_wall_clock("scheduled_at")
    run_keys = runs.select(
        "run_id",
        F.date_format(wall, "yyyyMMdd").alias("run_date"),
        F.date_format(wall, "yyyyMMdd'T'HHmmss").alias("run_ts"),
    )
    rows = responses.join(run_keys, "run_id")
    overwrite_partitions(rows, out_dir, ["run_date", "run_ts"])


def read_layout(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Read a layout with partition values kept as text (``007`` stays ``007``)."""
    return spark.read.schema(schema).parquet(out_dir)


# ------------------------------------------------------------------- views

def publish_sql_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Create or replace a permanent view in the catalog from SQL text.  The text
    is analysed on every read, so a view over a table folder sees rows appended later."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
