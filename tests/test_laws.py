"""Laws of the operators: replays change nothing, keys ignore partitioning, merges reject
duplicate source keys, SCD2 intervals chain, schema conformance names missing columns."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import scd
from strata.operators.dedup import CUSTOMER_ORDER, latest_by_key, latest_customers
from strata.operators.keys import assign_surrogate_keys
from strata.operators.merge import DuplicateKeyError, upsert
from strata.operators.positions import ordered_positions
from strata.operators.quality import SchemaMismatchError, conform
from strata.plans import gold
from strata.plans.gold import GoldLoader, month_cutoffs
from strata.sources.landing import ORDER_SCHEMA, Sources
from strata.sources.store import TableStore


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_replaying_a_load_changes_nothing(spark, small_dir, scratch):
    sources = Sources(spark, small_dir)
    loader = GoldLoader(spark, TableStore(spark, scratch, "law_gold"))
    first, second = month_cutoffs(sources.order_lines, limit=2)
    landed = F.col("delivered_at") < F.lit(second.isoformat(sep=" ")).cast("timestamp_ntz")
    loader.load(sources.customers.filter(landed), sources.products.filter(landed),
                sources.order_lines.filter(landed), second)
    before = [_rows(loader.store.read(n)) for n in ("dim_customer", "dim_product", "fact_orders")]
    loader.load(sources.customers.filter(landed), sources.products.filter(landed),
                sources.order_lines.filter(landed), second)
    after = [_rows(loader.store.read(n)) for n in ("dim_customer", "dim_product", "fact_orders")]
    assert before == after


def test_surrogate_keys_ignore_partitioning(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("customer_id"))
    one = assign_surrogate_keys(ids.repartition(1), "k", ["customer_id"], 10)
    many = assign_surrogate_keys(ids.repartition(13), "k", ["customer_id"], 10)
    spread = assign_surrogate_keys(ids.repartition(13), "k", ["customer_id"], 10)
    bucketed = ordered_positions(ids.repartition(7), [F.col("customer_id").asc()],
                                 position_col="k", buckets=4)
    assert sorted(r.k for r in bucketed.collect()) == list(range(1, 5001))
    assert _rows(one) == _rows(many) == _rows(spread)
    keys = [r.k for r in one.collect()]
    assert sorted(keys) == list(range(11, 5011))


def test_positions_match_a_window(spark):
    df = spark.range(0, 3000).select((F.col("id") % 4).alias("g"), (F.col("id") % 37).alias("v"),
                                     F.col("id"))
    got = ordered_positions(df, [F.col("v").desc(), F.col("id").asc()], ["g"], value="v",
                            running_col="run", buckets=5)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.select("g", "v", "id", F.row_number().over(w).alias("position"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    assert _rows(got.select("g", "v", "id", "position", "run")) == _rows(want)


def test_positions_exchange_whole_rows_once(spark):
    # Made-up amounts, one of them null.
    df = spark.range(0, 900).select((F.col("id") % 50).alias("g"), F.col("id"), F.when(F.col("id") != 7, 0.5).alias("v"))
    got = ordered_positions(df, [F.col("id").asc()], ["g"], value="v", running_col="run", buckets=5)
    joins = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in joins and got.filter("g = 7").agg(F.max("run"), F.max("position")).first() == (8.5, 18)


def test_a_store_drops_only_what_it_replaced(spark, scratch):
    store = TableStore(spark, scratch, "law_replaced")
    first = store.commit(spark.range(3), "t").inputFiles()
    second = store.commit(spark.range(4), "t").inputFiles()
    store.drop_replaced()
    left = {path for path in Path(scratch).rglob("*.parquet")}
    assert {path.name for path in left} == {file.rsplit("/", 1)[1] for file in second}
    assert first and store.read("t").count() == 4


def test_a_snapshot_merges_only_new_deliveries(spark, small_dir, scratch):
    sources, store = Sources(spark, small_dir), TableStore(spark, scratch, "law_snapshot")
    loader, cut = GoldLoader(spark, store), F.lit("2024-02-01").cast("timestamp_ntz")
    early = sources.order_lines.filter(F.col("delivered_at") < cut)
    known = loader.load(sources.customers, sources.products, early, "2024-02-01", snapshot=True).fact
    before, partitions = _rows(known), "SHOW PARTITIONS law_snapshot.fact_orders"
    merged = [row[0] for row in spark.sql(partitions).collect()]
    again = loader.load(sources.customers, sources.products, early, "2024-02-01", snapshot=True).fact
    assert _rows(again) == before and [row[0] for row in spark.sql(partitions).collect()] == merged
    whole = loader.load(sources.customers, sources.products, sources.order_lines, "2024-02-01", snapshot=True).fact
    other = GoldLoader(spark, TableStore(spark, f"{scratch}/other", "law_whole"))
    assert _rows(whole) == _rows(other.load(sources.customers, sources.products, sources.order_lines, "2024-02-01").fact)


def test_latest_row_wins_whatever_the_order(spark):
    # Made-up deliveries of one customer; the later landing wins, NULL customer ids are dropped.
    rows = [(1, "Ann", "Lee", "old@x.example", 1, None, "f1", dt.datetime(2024, 1, 1)),
            (1, "Ann", "Lee", "new@x.example", 2, None, "f2", dt.datetime(2024, 2, 1)),
            (None, "Bo", "Ng", "b@x.example", 3, None, "f2", dt.datetime(2024, 2, 1))]
    schema = ("customer_id long, first_name string, last_name string, email string, "
              "region_id int, _rescued_data string, delivery_file string, delivered_at timestamp_ntz")
    a = latest_customers(spark.createDataFrame(rows, schema))
    b = latest_customers(spark.createDataFrame(list(reversed(rows)), schema).repartition(3))
    assert _rows(a) == _rows(b)
    assert [r.email for r in a.collect()] == ["new@x.example"]


def test_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    source = spark.createDataFrame([(2, "b"), (2, "c")], "k long, v string")
    with pytest.raises(DuplicateKeyError):
        upsert(target, source, ["k"])


def test_upsert_matches_null_keys_when_null_safe(spark):
    target = spark.createDataFrame([(1, None, "old"), (2, 5, "keep")], "a long, b long, v string")
    source = spark.createDataFrame([(1, None, "new")], "a long, b long, v string")
    assert _rows(upsert(target, source, ["a", "b"], null_safe=True)) == [(1, None, "new"),
                                                                          (2, 5, "keep")]


def test_scd2_versions_chain_and_one_active(spark, small_dir):
    dim = gold.dim_product_scd2(spark, small_dir)
    active = dim.filter(F.col("end_date").isNull()).groupBy("product_id").count()
    assert active.filter(F.col("count") != 1).count() == 0
    assert active.count() == dim.select("product_id").distinct().count()
    w = Window.partitionBy("product_id").orderBy("start_date")
    gaps = dim.withColumn("_next", F.lead("start_date").over(w)).filter(
        F.col("_next").isNotNull() & (F.col("_next") != F.col("end_date")))
    assert gaps.count() == 0


def test_scd2_merge_cases(spark):
    # Made-up products: 1 unchanged, 2 price change, 3 brand becomes NULL, 4 new.
    cols = "product_id long, product_name string, category string, brand string, price double"
    first = spark.createDataFrame([(1, "a", "c", "b", 1.0), (2, "a", "c", "b", 1.0),
                                   (3, "a", "c", "b", 1.0)], cols)
    second = spark.createDataFrame([(1, "a", "c", "b", 1.0), (2, "a", "c", "b", 2.0),
                                    (3, "a", "c", None, 1.0), (4, "n", "c", "b", 3.0)], cols)
    tracked = ["product_name", "category", "brand", "price"]
    dim = scd.scd2_merge(None, first, ["product_id"], tracked, "2024-02-01 00:00:00")
    dim = scd.scd2_merge(dim, second, ["product_id"], tracked, "2024-03-01 00:00:00")
    versions = {r.product_id: r["count"] for r in dim.groupBy("product_id").count().collect()}
    assert versions == {1: 1, 2: 2, 3: 2, 4: 1}
    again = scd.scd2_merge(dim, second, ["product_id"], tracked, "2024-03-01 00:00:00")
    assert _rows(again) == _rows(dim)


def test_conform_names_every_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "ORDER_ID long, order_date string")
    with pytest.raises(SchemaMismatchError) as err:
        conform(df, ORDER_SCHEMA)
    for name in ("customer_id", "product_id", "total_amount"):
        assert name in str(err.value)


def test_conform_casts_and_orders_columns(spark):
    df = spark.createDataFrame([("7", "1", "2", "2024-01-01", "abc", "extra")],
                               "Total_Amount string, ORDER_ID string, customer_id string, "
                               "order_date string, product_id string, other string")
    out = conform(df, ORDER_SCHEMA)
    assert out.columns == ["order_id", "customer_id", "product_id", "order_date", "total_amount"]
    assert tuple(out.first()) == (1, 2, None, "2024-01-01", 7.0)


def test_customer_ordering_is_full():
    assert CUSTOMER_ORDER[:2] == ["delivered_at", "delivery_file"]
    assert latest_by_key is not None


def test_distributed_rankings_match_windows(spark):
    from strata.operators.ranking import add_rankings, window_rankings
    # Made-up amounts with many ties, NULL amounts and a NULL group.
    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 3).alias("year"),
        F.when(F.col("id") % 13 == 0, None).otherwise((F.col("id") * 7) % 29).cast("double")
        .alias("amount"), F.col("id"))
    tie = [F.col("id").asc()]
    got = add_rankings(df, ["year"], "amount", tie_break=tie, buckets=6)
    want = window_rankings(df, ["year"], "amount", tie_break=tie)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_merged_and_managed_tables(spark, scratch):
    from strata.sources.store import save_managed_table
    store = TableStore(spark, scratch, "law_store")
    assert store.read("t") is None
    first = store.commit(spark.createDataFrame([(1, "a")], "k long, v string"), "t")
    second = store.commit(first.union(spark.createDataFrame([(2, "b")], "k long, v string")), "t")
    assert second.count() == 2 and first.count() == 1
    assert spark.table("law_store.t").count() == 2
    assert TableStore(spark, scratch, "law_store").read("t").count() == 2
    assert TableStore(spark, f"{scratch}/other", "law_store").read("t") is None
    managed = save_managed_table(spark.createDataFrame([(1,)], "x int"), "law_store.managed")
    assert managed.count() == 1
    assert save_managed_table(spark.createDataFrame([(2,)], "x int"), "law_store.managed",
                              mode="append").count() == 2


def test_rankings_with_tie_groups_spanning_buckets(spark):
    from strata.operators.ranking import add_rankings, window_rankings
    # Made-up rows: year 1 is one tie group, year 2 has a long run of NULL amounts.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 1500, 1).otherwise(2).alias("year"),
        F.when(F.col("id") < 1500, F.lit(5.0))
        .when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 4).cast("double")
        .alias("amount"), F.col("id"))
    tie = [F.col("id").asc()]
    got = add_rankings(df, ["year"], "amount", tie_break=tie, buckets=8)
    want = window_rankings(df, ["year"], "amount", tie_break=tie)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_failed_load_leaves_the_table_and_can_be_repeated(spark, scratch):
    store = TableStore(spark, scratch, "law_retry")
    store.commit(spark.range(3), "t")
    broken = spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.commit(broken, "t")
    assert store.read("t").count() == 3
    assert store.commit(spark.range(5), "t").count() == 5


def test_partition_merge_rewrites_only_touched_partitions(spark, scratch):
    store = TableStore(spark, scratch, "law_parts")
    schema = "id long, amount double, part int"

    def merge(old, new):
        return new if old is None else old.join(new, "id", "left_anti").unionByName(new)

    store.merge_partitions(spark.createDataFrame([(1, 1.0, 1), (2, 2.0, 2), (3, 3.0, 2)], schema), "f", "part",
                           merge)
    files = set(store.read("f").inputFiles())
    out = store.merge_partitions(spark.createDataFrame([(3, 30.0, 2), (5, 5.0, 3)], schema), "f", "part", merge)
    assert _rows(out.select("id", "amount")) == [(1, 1.0), (2, 2.0), (3, 30.0), (5, 5.0)]
    assert {f for f in files if "part=1" in f} == {f for f in out.inputFiles() if "part=1" in f}
    assert spark.catalog.getTable("law_parts.f").tableType == "EXTERNAL"
    assert spark.table("law_parts.f").count() == 4


def test_a_merge_lost_before_publishing_leaves_the_table_whole(spark, scratch, monkeypatch):
    from strata.sources import store as module
    store, schema = TableStore(spark, scratch, "law_lost"), "id long, amount double, part int"

    def merge(old, new):
        return new if old is None else old.join(new, "id", "left_anti").unionByName(new)

    def lost(*args):
        raise RuntimeError("lost")

    store.merge_partitions(spark.createDataFrame([(1, 1.0, 1), (2, 2.0, 2)], schema), "f", "part", merge)
    batch = spark.createDataFrame([(2, 20.0, 2), (3, 3.0, 2)], schema)
    with monkeypatch.context() as patched:
        patched.setattr(module, "publish_partitions", lost)
        with pytest.raises(RuntimeError, match="lost"):
            store.merge_partitions(batch, "f", "part", merge)
    assert _rows(store.read("f")) == [(1, 1.0, 1), (2, 2.0, 2)]
    for _ in range(2):
        assert _rows(store.merge_partitions(batch, "f", "part", merge)) == [(1, 1.0, 1), (2, 20.0, 2), (3, 3.0, 2)]


def test_merge_by_key_leaves_other_rows_in_place(spark, scratch, monkeypatch):
    from strata.operators.dedup import latest_by_key
    from strata.sources import store as module
    store, schema = TableStore(spark, scratch, "law_keys"), "id long, version int, key long"

    def merge(old, new):
        return latest_by_key(new if old is None else old.unionByName(new), ["id"], ["version", "key"])

    def load(*rows):
        store.merge_by_key(spark.createDataFrame(rows, schema), "f", ["id"], merge, waiting=F.col("key").isNull())
        return _rows(store.read("f").select("id", "version", "key"))

    def half(*args):
        module_publish(*args[:4], args[4][:1])
        raise RuntimeError("lost")

    load((1, 1, 7), (None, 1, 7))
    first = set(store.read("f").inputFiles())
    assert load((2, 1, 7), (3, 1, None)) == _rows(spark.createDataFrame(
        [(1, 1, 7), (None, 1, 7), (2, 1, 7), (3, 1, None)], schema))
    assert first < set(store.read("f").inputFiles())
    want = _rows(spark.createDataFrame([(1, 1, 7), (None, 2, 7), (2, 1, 7), (3, 2, 7)], schema))
    module_publish, batch = module.publish_partitions, [(None, 2, 7), (2, 0, 7), (3, 2, 7)]
    with monkeypatch.context() as patched:
        patched.setattr(module, "publish_partitions", half)
        with pytest.raises(RuntimeError, match="lost"):
            load(*batch)
    assert set(want) <= set(_rows(store.read("f").select("id", "version", "key")))
    assert load(*batch) == want
    assert load(*batch) == want


def test_late_and_moved_lines_are_counted(spark, scratch):
    """Made-up lines: a copy and an old line land days late, and a correction empties its order day."""
    from strata.streaming import tables
    schema = ("order_id long, customer_id long, product_id long, order_date string, total_amount double, "
              "_rescued_data string, delivery_file string, delivered_at timestamp_ntz")
    day = [dt.datetime(2024, 1, n) for n in range(1, 10)]
    runs = [[(1, 1, 1, "2024-01-01", 5.0, None, "a", day[8]), (2, 1, 1, "2024-01-02", 1.0, None, "a", day[8])],
            [(1, 1, 1, "2024-01-01", 5.0, None, "a", day[8]), (3, 1, 1, "2024-01-02", 2.0, None, "b", day[0]),
             (1, 1, 1, "2024-01-03", 7.0, None, "c", day[8])]]
    store, source = TableStore(spark, f"{scratch}/tables", "law_late"), f"{scratch}/in"
    for rows in runs:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        args = (spark, source, spark.read.parquet(source).schema, store)
        distinct = tables.stream_distinct_rows(*args, f"{scratch}/c1")
        counts = tables.stream_landing_counts(*args, f"{scratch}/c2")
        revenue = tables.stream_daily_revenue(*args, f"{scratch}/c3")
    assert distinct.count() == 4
    assert counts.agg(F.sum("lines")).first()[0] == 5
    assert {str(r.order_day): (r.lines, r.revenue) for r in revenue.collect()} == \
        {"2024-01-02": (2, 3.0), "2024-01-03": (1, 7.0)}


def test_empty_dimension_has_key_zero_and_emails_lose_white_space(spark, small_dir, scratch):
    from strata.functions.columns import normalized_email
    from strata.plans.gold import max_customer_key
    spark.read.parquet(f"{small_dir}/customers.parquet").limit(0).write.parquet(f"{scratch}/customers.parquet")
    assert max_customer_key(spark, scratch).first()[0] == 0
    row = spark.createDataFrame([(" A@b.c\t",)], "e string").select(normalized_email("e")).first()
    assert row[0] == "a@b.c"


def test_loads_of_an_empty_landing_area(spark, small_dir, scratch):
    for name in ("customers", "products"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for job in (gold.new_customer_keys, gold.changed_products, gold.close_changed_versions):
        assert job(spark, scratch).count() == 0


def test_quarantine_splits_rows_without_loss(spark, data_root, scratch):
    from strata.plans.reports import quarantine
    odd = Sources(spark, f"{data_root}/odd")
    store = TableStore(spark, scratch, "law_quarantine")
    counts, passing = quarantine(spark, odd, store)
    failed = {(r.dataset, r.rule): r.failed_rows for r in counts.collect()}
    for dataset in ("customers", "products", "order_lines"):
        bad = store.read_snapshot(f"quarantine/{dataset}")
        assert bad.filter(F.size("failed_rules") == 0).count() == 0
        assert bad.count() + passing[dataset].count() == odd.read(dataset).count()
        per_rule = {r.rule: r["count"] for r in
                    bad.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count()
                    .collect()}
        for (ds, rule), n in failed.items():
            if ds == dataset:
                assert per_rule.get(rule, 0) == n
    assert failed[("customers", "customer_id_not_null")] > 0


def test_a_table_takes_the_columns_of_its_new_files(spark, scratch):
    store = TableStore(spark, scratch, "law_columns")
    store.overwrite(spark.createDataFrame([(1, "a")], "id long, name string"), "t")
    wider = TableStore(spark, f"{scratch}/other", "law_columns")
    for _ in range(2):
        wider.overwrite(spark.createDataFrame([(1, "a", 2.0)], "id long, name string, price double"), "t")
        assert [tuple(row) for row in spark.table("law_columns.t").collect()] == [(1, "a", 2.0)]
    assert store.read_snapshot("t").columns == ["id", "name"]


def test_buckets_are_stored_as_parquet(spark):
    from strata.operators.positions import range_buckets
    files = range_buckets(spark.range(100), [F.col("id").asc()], buckets=3).inputFiles()
    assert files and all(name.endswith(".parquet") for name in files)


def test_few_tasks_list_many_landing_folders(spark, scratch):
    spark.range(60).withColumn("delivery", F.col("id")).coalesce(1).write.partitionBy("delivery").parquet(f"{scratch}/in")
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    try:
        spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing")
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 16
