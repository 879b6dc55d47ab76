"""Ingest new raw logs, then merge their rows into stored minute-keyed tables.

A stored table (bars or the 30-column minute table) is Parquet partitioned by
UTC day. After an ingest run, only the (symbol, minute) keys touched by the new
rows are recomputed, from the lake plus the new rows of those minutes. Because
cumulative delta runs through all of a symbol's minutes, every later stored row
of an affected symbol gets a new cvd_contracts: the symbol's last cvd before its
first touched minute plus the running delta from there. Only the day
partitions holding changed rows are rewritten (dynamic partition overwrite);
all other files stay in place. A rerun that converts nothing writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeflow.functions.timecols import minute_floor, utc_day
from tapeflow.operators import bars as bar_ops
from tapeflow.operators import minute_table as mt
from tapeflow.operators.quotes import quote_pressure_1m
from tapeflow.operators.windows import running_sum
from tapeflow.plans.exports import write_sequential_dataset
from tapeflow.plans.ingest import IngestPaths, read_run_manifest, run_ingest
from tapeflow.schemas import BAR_COLUMNS, MINUTE_TABLE_COLUMNS, QUOTE_DUMPS, TRADE_TICKS
from tapeflow.session import materialize, new_work_dir, use_utc
from tapeflow.sources.lake import read_table

KEY = ["symbol", "minute"]


def _keys(rows: DataFrame) -> DataFrame:
    valid = rows.where(F.col("symbol").isNotNull() & F.col("utc_now").isNotNull())
    return valid.select("symbol", minute_floor(F.col("utc_now")).alias("minute")).distinct()


def _in_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows (with utc_now) whose (symbol, minute) is among `keys`, which aren't empty.

    The keys' time range comes first, so that the scan skips files and row groups outside it.
    """
    first, last = keys.agg(F.unix_micros(F.min("minute")), F.unix_micros(F.max("minute"))).first()
    in_range = F.col("utc_now").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last + 60_000_000)))
    tagged = rows.where(in_range).withColumn("__minute", minute_floor(F.col("utc_now")))
    picked = tagged.join(keys.withColumnRenamed("minute", "__minute"), ["symbol", "__minute"], "left_semi")
    return picked.drop("__minute")


def write_store(rows: DataFrame, path: str) -> None:
    """Write a minute-keyed table partitioned by UTC day."""
    (rows.withColumn("day", utc_day(F.col("minute")))
     .write.mode("errorifexists").option("compression", "zstd").partitionBy("day").parquet(path))


def read_store(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def upsert_minutes(
    spark: SparkSession, store: str, columns: list[str], touched: DataFrame,
    recompute: Callable[[DataFrame], DataFrame], staging: str,
) -> bool:
    """Replace the rows of `touched` keys and carry cvd_contracts forward; False if nothing was touched."""
    touched = materialize(touched)
    if touched.isEmpty():
        return False
    stored = spark.read.parquet(store)
    fresh = materialize(recompute(touched))  # read three times below; the lake is scanned once
    first = touched.groupBy("symbol").agg(F.min("minute").alias("__first"))
    affected = stored.join(first, "symbol")
    later = (affected.where(F.col("minute") >= F.col("__first"))
             .join(fresh.select(*KEY), KEY, "left_anti").drop("__first", "day", "cvd_contracts"))
    base = (affected.where(F.col("minute") < F.col("__first"))
            .groupBy("symbol").agg(F.max_by("cvd_contracts", "minute").alias("__base")))
    tail = fresh.unionByName(later.select(*fresh.columns))
    tail = running_sum(tail, ["symbol"], "minute", "delta_contracts", "__run").join(base, "symbol", "left")
    changed = tail.withColumn("cvd_contracts", F.col("__run") + F.coalesce(F.col("__base"), F.lit(0.0)))
    changed = materialize(changed.select(*columns).withColumn("day", utc_day(F.col("minute"))))

    days = changed.select("day").distinct()
    kept = stored.join(days, "day", "left_semi").join(changed.select(*KEY), KEY, "left_anti")
    staged = kept.select(*columns, "day").unionByName(changed)
    staged.write.mode("errorifexists").option("compression", "zstd").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("day").parquet(store))
    return True


def _read_new(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except Exception as err:  # nothing was published for this kind
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def refresh_bars(spark: SparkSession, store: str, lake_ticks: DataFrame, new_ticks: DataFrame, staging: str) -> bool:
    """Merge new ticks into the stored bar table."""
    ticks = lake_ticks.unionByName(new_ticks)

    def recompute(keys: DataFrame) -> DataFrame:
        bars = bar_ops.bars_from_levels(bar_ops.levels_with_order(_in_keys(ticks, keys)))
        return bars.select(*[c for c in BAR_COLUMNS if c != "cvd_contracts"])

    return upsert_minutes(spark, store, BAR_COLUMNS, _keys(new_ticks), recompute, staging)


def refresh_minute_table(
    spark: SparkSession, store: str, lake_ticks: DataFrame, new_ticks: DataFrame,
    lake_quotes: DataFrame, new_quotes: DataFrame, staging: str,
) -> bool:
    """Merge new ticks and quotes into the stored minute table."""
    ticks = lake_ticks.unionByName(new_ticks)
    quotes = lake_quotes.unionByName(new_quotes)
    touched = _keys(new_ticks).unionByName(_keys(new_quotes)).distinct()

    def recompute(keys: DataFrame) -> DataFrame:
        bars = mt.bars_with_speed(_in_keys(ticks, keys), cvd=False)
        pressure = quote_pressure_1m(_in_keys(quotes, keys))
        return bars.join(pressure, KEY, "left").select(*[c for c in MINUTE_TABLE_COLUMNS if c != "cvd_contracts"])

    return upsert_minutes(spark, store, MINUTE_TABLE_COLUMNS, touched, recompute, staging)


def _ingest(spark: SparkSession, data_dir: str, root: str, run: str) -> IngestPaths:
    t = {n: read_table(spark, data_dir, n) for n in ("log_files", "raw_log_lines", "ingest_manifest")}
    paths = IngestPaths(lake=f"{root}/lake", manifest=f"{root}/manifest", work=f"{root}/{run}")
    manifest = read_run_manifest(spark, t["ingest_manifest"], paths.manifest)
    run_ingest(spark, t["log_files"], t["raw_log_lines"], manifest, paths)
    return paths


def bars_refresh_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of the lake, stored; then an ingest run and the merge of its new ticks."""
    use_utc(spark)
    root = new_work_dir(spark, "bars-refresh")
    lake_ticks = read_table(spark, data_dir, "trade_ticks")
    store = f"{root}/bars"
    write_store(bar_ops.bars_1m(lake_ticks), store)
    paths = _ingest(spark, data_dir, root, "run-1")
    new_ticks = _read_new(spark, f"{paths.lake}/trade_ticks", TRADE_TICKS)
    refresh_bars(spark, store, lake_ticks, new_ticks, f"{paths.work}/staged-bars")
    return read_store(spark, store, BAR_COLUMNS)


def minute_table_refresh_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored minute table and its exports, refreshed with the ticks and quotes of an ingest run."""
    use_utc(spark)
    root = new_work_dir(spark, "minute-table-refresh")
    lake_ticks = read_table(spark, data_dir, "trade_ticks")
    lake_quotes = read_table(spark, data_dir, "quote_dumps")
    store = f"{root}/minutes"
    write_store(mt.minute_table(lake_ticks, lake_quotes), store)
    exports = f"{root}/exports"
    write_sequential_dataset(read_store(spark, store, MINUTE_TABLE_COLUMNS), exports)
    paths = _ingest(spark, data_dir, root, "run-1")
    new_ticks = _read_new(spark, f"{paths.lake}/trade_ticks", TRADE_TICKS)
    new_quotes = _read_new(spark, f"{paths.lake}/quote_dumps", QUOTE_DUMPS)
    if refresh_minute_table(spark, store, lake_ticks, new_ticks, lake_quotes, new_quotes, f"{paths.work}/staged"):
        write_sequential_dataset(read_store(spark, store, MINUTE_TABLE_COLUMNS), exports)
    return read_store(spark, store, MINUTE_TABLE_COLUMNS)
