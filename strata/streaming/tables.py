"""Continuously maintained tables fed by the landing or bronze streams.

Rows that stand for themselves are appended by Spark's file sink. Counts per hour and the latest state
per key are kept in the stream's state, and their updates merged into a table. Where a row can repeat or
replace an earlier one, each micro-batch is merged into the partitions it touches. All merges give the
same result if a batch is delivered twice, and no row is too late to count.

Every entry point drains what is available (``availableNow``) and returns when
the stream stops, so a scheduler can run it repeatedly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.columns import order_time
from strata.operators.dedup import LINE_KEY, current_lines, latest_by_key
from strata.operators.history import CHANGE_KEY, CHANGE_SEQUENCE, CHANGE_ORDER, product_history
from strata.plans.silver import clean_orders, clean_products
from strata.session import checkpoint_root, configure, intermediate_tables, stored
from strata.sources.store import TableStore, register_table

EVENT_TIME = "_event_time"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HEAP_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) instead of executor heap.

    State here grows with the number of customers or distinct rows in the
    watermark, which at scale does not fit in memory. A provider the caller
    chose explicitly is left alone; a checkpoint keeps the provider it was
    started with.
    """
    if spark.conf.get(STATE_PROVIDER, HEAP_PROVIDER) == HEAP_PROVIDER:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``path`` (subfolders included), oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _drain(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _merge_sink(store: TableStore, name: str,
                merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> Callable:
    """A foreachBatch function that makes ``merge(current, batch)`` the new content of ``name``."""
    def run(batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(store.spark)
        store.commit(merge(store.read(name), batch.checkpoint()), name)
    return run


# -- silver and staging -----------------------------------------------------------------------

def stream_silver_orders(spark: SparkSession, bronze_dir: str, schema: StructType, silver_dir: str,
                         checkpoint_dir: str, table: str = "silver.orders_live") -> DataFrame:
    """Clean each new bronze order row as the silver snapshot does and append it to silver."""
    configure(spark)
    cleaned = clean_orders(file_stream(spark, bronze_dir, schema))
    _drain(cleaned.writeStream.format("parquet").outputMode("append")
           .option("checkpointLocation", checkpoint_dir).option("path", silver_dir))
    register_table(spark, table, silver_dir)
    return spark.table(table)


def stage_products(spark: SparkSession, bronze_dir: str, schema: StructType, stage_dir: str,
                   checkpoint_dir: str, discount_function: str,
                   table: str = "gold.product_stage", view: str = "product_stage_view") -> DataFrame:
    """Append each new bronze product row, cleaned like silver, to a staging table; expose a view.

    The staging table is registered by name; the view over it is what the
    dimension build reads.
    """
    configure(spark)
    cleaned = clean_products(file_stream(spark, bronze_dir, schema), discount_function)
    _drain(cleaned.writeStream.format("parquet").outputMode("append")
           .option("checkpointLocation", checkpoint_dir).option("path", stage_dir))
    register_table(spark, table, stage_dir)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM {table}")
    return spark.table(view)


# -- stateful operators -------------------------------------------------------------------------

def stream_distinct_rows(spark: SparkSession, source_dir: str, schema: StructType,
                         store: TableStore, checkpoint_dir: str, name: str = "distinct_rows") -> DataFrame:
    """Drop rows equal in every column to an earlier row, however late they land.

    A copy has its original's landing time, so a micro-batch is compared with its own landing days.
    """
    configure(spark)
    day = "landing_day"

    def run(batch: DataFrame, batch_id: int) -> None:
        landed = F.coalesce(F.to_date("delivered_at"), F.lit("1970-01-01").cast("date"))
        store.merge_partitions(
            stored(batch.withColumn(day, landed), "batch"), name, day,
            # Copies come from files of one name, so these files and not all tasks write to a day.
            lambda old, new: (new if old is None else old.unionByName(new)).repartition(day, "delivery_file").distinct())

    _drain(file_stream(spark, source_dir, schema).writeStream
           .option("checkpointLocation", checkpoint_dir).foreachBatch(run))
    return store.read(name).drop(day)


def stream_landing_counts(spark: SparkSession, source_dir: str, schema: StructType,
                          store: TableStore, checkpoint_dir: str,
                          name: str = "landing_counts_per_hour") -> DataFrame:
    """Rows and raw amount landed per one-hour window of ``delivered_at``.

    Updated windows are merged into a table keyed by window start. The state holds one row per hour
    and never expires, so a file may land with any delay.
    """
    configure(spark)
    use_disk_backed_state(spark)
    stream = file_stream(spark, source_dir, schema)
    counts = (stream.withColumn(EVENT_TIME, F.col("delivered_at").cast("timestamp"))
              .groupBy(F.window(EVENT_TIME, "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("amount"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "lines", "amount"))

    def merge(current, batch):
        if current is None:
            return batch
        return current.join(batch.select("window_start"), "window_start", "left_anti") \
            .unionByName(batch)

    _drain(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
           .foreachBatch(_merge_sink(store, name, merge)))
    return store.read(name)


# Latest customer state: the greatest (delivered_at, delivery_file, email, last_name, first_name,
# region_id) per customer, NULL lowest.
CUSTOMER_STATE_ORDER = ["delivered_at", "delivery_file", "email", "last_name", "first_name",
                        "region_id"]


def stream_latest_customer_state(spark: SparkSession, source_dir: str, schema: StructType,
                                 store: TableStore, checkpoint_dir: str,
                                 name: str = "customer_state") -> DataFrame:
    """Each customer's latest delivered state; an older row landing late changes nothing."""
    configure(spark)
    use_disk_backed_state(spark)
    stream = file_stream(spark, source_dir, schema).filter(F.col("customer_id").isNotNull())
    latest = (stream.groupBy("customer_id")
              .agg(F.max(F.struct(*[F.col(c) for c in CUSTOMER_STATE_ORDER])).alias("s"))
              .select("customer_id", "s.email", "s.region_id", "s.delivered_at"))

    def merge(current, batch):
        if current is None:
            return batch
        return current.join(batch.select("customer_id"), "customer_id", "left_anti") \
            .unionByName(batch)

    _drain(latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
           .foreachBatch(_merge_sink(store, name, merge)))
    return store.read(name)


# -- foreachBatch merges -------------------------------------------------------------------------

def merge_current_lines(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Current lines after a micro-batch: a stored line is replaced only by a greater one."""
    return current_lines(batch if current is None else current.unionByName(batch))


def upsert_current_lines(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """Merge a micro-batch into the table of current lines. Its many small files are read once."""
    with intermediate_tables(store.spark):
        return store.merge_by_key(stored(current_lines(batch), "batch"), name, LINE_KEY, merge_current_lines)


def stream_order_upsert(spark: SparkSession, source_dir: str, schema: StructType,
                        store: TableStore, checkpoint_dir: str,
                        name: str = "order_lines_current",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each micro-batch of landed order lines into a keyed table of current lines.

    A stored line is replaced only by a greater one, so a batch delivered
    twice changes nothing.
    """
    configure(spark)
    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)

    def run(batch: DataFrame, batch_id: int) -> None:
        upsert_current_lines(store, name, batch)

    _drain(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(run))
    return store.read(name)


def daily_revenue(current: DataFrame) -> DataFrame:
    """Lines and revenue per order day over current lines (NULL day a group)."""
    day = F.to_date(order_time("order_date"))
    return current.groupBy(day.alias("order_day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"))


def stream_daily_revenue(spark: SparkSession, source_dir: str, schema: StructType,
                         store: TableStore, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue per order day, corrected as re-deliveries and late lines arrive.

    The stream maintains the current lines, and each run sums them up by day at its end. The sums
    never depend on which lines they held before, so a correction may also move a line to another day,
    and a run that was interrupted needs no repair.
    """
    lines = stream_order_upsert(spark, source_dir, schema, store, checkpoint_dir,
                                max_files_per_trigger=max_files_per_trigger)
    return store.commit(daily_revenue(lines), "daily_revenue")


FILE_KEY = [*LINE_KEY, "delivered_at", "delivery_file"]


def line_amounts(known: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Each line's amount in each file that holds it, with the amount in the file before.

    A file that lands late takes its place between two earlier ones, whose amounts are compared anew.
    """
    rows = batch.select(*FILE_KEY, "total_amount")
    if known is not None:
        rows = rows.unionByName(known.select(*FILE_KEY, F.col("new_amount").alias("total_amount")))
    amounts = rows.groupBy(*FILE_KEY).agg(F.max("total_amount").alias("new_amount"))
    before = Window.partitionBy(*LINE_KEY).orderBy("delivered_at", "delivery_file")
    return amounts.withColumns({
        "old_amount": F.lag("new_amount").over(before),
        "corrected": F.lag(F.lit(True)).over(before).isNotNull()
        & ~F.lag("new_amount").over(before).eqNullSafe(F.col("new_amount"))})


def stream_amount_corrections(spark: SparkSession, source_dir: str, schema: StructType, store: TableStore,
                              checkpoint_dir: str, name: str = "line_amounts",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """A ledger entry for each delivery that changes the amount of an order line.

    Each micro-batch is merged with the stored amounts of its own lines. The entries follow from the
    files that hold a line alone, so neither their grouping into batches nor a batch delivered
    twice makes a difference.
    """
    configure(spark)

    def run(batch: DataFrame, batch_id: int) -> None:
        with intermediate_tables(spark):
            amounts = batch.groupBy(*FILE_KEY).agg(F.max("total_amount").alias("total_amount"))
            store.merge_by_key(stored(amounts, "batch"), name, LINE_KEY, line_amounts)

    _drain(file_stream(spark, source_dir, schema, max_files_per_trigger).writeStream
           .option("checkpointLocation", checkpoint_dir).foreachBatch(run))
    return store.read(name).filter("corrected").select(*FILE_KEY, "old_amount", "new_amount")


def stream_product_history(spark: SparkSession, source_dir: str, schema: StructType,
                           store: TableStore, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the product change stream to a type 2 history keyed by product, sequenced by update time.

    Raw changes are kept, de-duplicated on (product, update time); each batch
    rebuilds the history of only the products it touched, so a late change
    takes its place by update time, splitting a version or bringing one back.
    """
    configure(spark)
    changes_name, history_name = "product_changes", "product_history"

    def run(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.filter(F.col(CHANGE_KEY).isNotNull())
        old = store.read(changes_name)
        merged = incoming if old is None else old.unionByName(incoming)
        changes = store.commit(latest_by_key(merged, [CHANGE_KEY, CHANGE_SEQUENCE], CHANGE_ORDER),
                               changes_name)
        touched = incoming.select(CHANGE_KEY).distinct()
        rebuilt = product_history(changes.join(touched, CHANGE_KEY, "left_semi"))
        prior = store.read(history_name)
        if prior is None:
            store.commit(rebuilt, history_name)
        else:
            kept = prior.join(touched, CHANGE_KEY, "left_anti")
            store.commit(kept.unionByName(rebuilt), history_name)

    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    _drain(stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(run))
    return store.read(history_name)
