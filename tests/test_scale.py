"""Scalability tests for skew handling, query plans, and scan, shuffle and write volumes."""

import json
import random
import re
from collections import Counter
from contextlib import contextmanager
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from priceloupe.operators.cleaning import clean_listings, with_price
from priceloupe.operators.comparables import find_out_of_range, build_reference_ranges
from priceloupe.operators.components import connected_components
from priceloupe.operators.history import price_periods
from priceloupe.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup, salted_join
from priceloupe.plans import chunks, cleaning, prices, reports
from priceloupe.schema import FEED_SCHEMA, PRICE_ON_REQUEST
from priceloupe.session import overridden
from priceloupe.sources.watched_folder import watch_feed
from priceloupe.storage import WorkFolder
from priceloupe.streaming.current import CurrentPrices, LatestListings
from priceloupe.streaming.runner import StreamSettings, await_all
from priceloupe.streaming.views import ReferencePrices
from priceloupe.tables.catalog import StoredCatalog
from tests.brute_force import assert_rows_equal
from tests.datasets import create_dataframe, make_sighting


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, a third with key 0 and a third with a null key."""
    return spark.range(30_000).selectExpr(
        "id", "array(0, NULL, id)[int(id % 3)] AS key"
    )


@pytest.fixture
def per_key(spark):
    return spark.range(0, 30_000, 2).selectExpr("id AS key", "id * 7 AS value")


@pytest.fixture
def executed_plan(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def rows_moved(spark, tmp_path_factory):
    """Return a context manager that counts ``shuffled`` and ``written`` rows from an event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")

    @contextmanager
    def capture_metrics():
        metrics = Counter()
        log_dir = tmp_path_factory.mktemp("events")
        listener_args = (
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
            if task := event.get("Task Metrics"):
                metrics["shuffled"] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["written"] += task["Output Metrics"]["Records Written"]

    return capture_metrics


def generate_distinct_sightings(spark, count, chunk):
    """Generate feed rows with distinct IDs, references and prices, offsetting prices by ``chunk``."""
    template = create_dataframe(
        spark, [make_sighting(chunk, 1, 0, seen=chunk, brand="Alder")], FEED_SCHEMA
    )
    df = template.withColumn(
        "id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(count)))
    )
    return df.withColumns(
        {"ref": F.expr("string(id)"), "price": F.expr(f"string(id + {chunk})")}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, per_key, no_broadcast, how):
    salted = salted_join(skewed, per_key, ["key"], how)
    assert sorted(salted.collect(), key=str) == sorted(
        skewed.join(per_key, "key", how).collect(), key=str
    )


def test_salted_join_distributes_hot_and_null_keys(
    spark, skewed, per_key, no_broadcast
):
    conf = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    with overridden(spark, conf):
        joined = salted_join(skewed, per_key, ["key"], "left")
        partition_stats = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("value"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 30_000 / 12


def test_broadcast_limit_applies_to_uncompressed_size(spark):
    compressible_df = spark.range(2000, numPartitions=1).withColumn(
        "text", F.lit("x" * 1000)
    )
    with overridden(spark, {BROADCAST_LIMIT_SETTING: "500000"}):
        assert Lookup(compressible_df.select("id"), ["id"]).is_small
        assert not Lookup(compressible_df, ["id"]).is_small


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(2**62, 2**62 + 1000), 200)
    star, cycle = list(range(300)), [-1, -2, -3]
    pairs = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in star),
        (-1, -2),
        (-2, -3),
        (-3, -1),
    ]
    edges = spark.createDataFrame(pairs * 2, "source long, target long")
    with WorkFolder(spark, "test") as work_dir:
        labels = connected_components(edges, work_dir).table
        members = labels.groupBy("component").agg(F.sort_array(F.collect_list("node")))
        assert_rows_equal(
            members.drop("component"),
            [[sorted(nodes)] for nodes in (chain, star, cycle)],
        )


@pytest.mark.parametrize("slice_seconds", [1, 600, 10**9])
def test_price_periods_are_independent_of_time_slice_size(spark, slice_seconds):
    rng = random.Random(4)
    asking_prices = [
        price
        for _ in range(80)
        for price in [rng.randint(0, 3)] * rng.choice([1, 2, 30])
    ]
    rows = [
        make_sighting(1, n, 7, seen=n / 60, price=f"${price}")
        for n, price in enumerate(asking_prices)
    ]
    runs = [list(run) for _, run in groupby(rows, key=lambda row: row["price"])]
    starts = [run[0]["seen_at"] for run in runs]
    period_prices = [float(run[0]["price"][1:]) for run in runs]
    ends = [*starts[1:], None]
    previous_prices = [None, *period_prices]
    expected = zip(
        [7] * len(runs), starts, ends, period_prices, previous_prices, map(len, runs)
    )
    feed = clean_listings(create_dataframe(spark, rows, FEED_SCHEMA))
    assert_rows_equal(price_periods(feed, slice_seconds), expected)


@pytest.mark.parametrize(
    "query",
    [
        reports.brand_price_statistics,
        prices.exact_price_quartiles,
        prices.zero_policy_comparison,
        prices.price_band_histogram,
    ],
)
def test_brand_aggregates_scan_two_columns_once_without_python_udfs(
    spark, sample_dir, executed_plan, monkeypatch, query
):
    monkeypatch.setattr("priceloupe.operators.statistics.evaluated", lambda df: df)
    plan = executed_plan(query(spark, sample_dir))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<price:string,brand:string>"
    ]
    assert plan.count(PRICE_ON_REQUEST) == 1, "the price text is parsed more than once"
    assert not re.search("Python|SinglePartition|Join", plan)


def test_price_history_scans_feed_once_with_predicate_pushdown(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(prices.listing_price_history(spark, sample_dir))
    assert re.findall(r"PushedFilters: \[(.*?)\]", plan) == [
        "IsNotNull(id), IsNotNull(seen_at)"
    ]


def test_extreme_listings_apply_group_limit_before_shuffle(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(prices.extreme_listings_by_brand(spark, sample_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query, condition",
    [
        (cleaning.salvage_broken_csv, "status = 'repaired' AND price_double > 0"),
        (chunks.shuffle_and_rebalance, "shuffle_rank < 10"),
    ],
)
def test_filter_does_not_duplicate_upstream_expressions(
    spark, sample_dir, executed_plan, query, condition
):
    result = query(spark, sample_dir)
    assert len(executed_plan(result.filter(condition))) < 2 * len(executed_plan(result))


def test_only_median_buckets_are_reshuffled(spark, sample_dir, executed_plan):
    plan = executed_plan(prices.reference_price_guide(spark, sample_dir))
    assert re.search(
        r"partial_count.*\n(.*Project.*\n)?.*BroadcastHashJoin.*LeftSemi", plan
    )


def test_validation_scans_raw_files_once(spark, sample_dir, executed_plan):
    assert (
        executed_plan(cleaning.salvage_broken_csv(spark, sample_dir)).count("FileScan")
        == 1
    )


@pytest.mark.parametrize("view_class", [LatestListings, CurrentPrices, ReferencePrices])
def test_small_batches_do_not_shuffle_or_rewrite_large_view(
    spark, tmp_path, rows_moved, view_class
):
    inbox = str(tmp_path / "inbox")
    settings = StreamSettings(str(tmp_path / "progress"), catch_up=True)
    view = view_class(spark, str(tmp_path / "view"))
    generate_distinct_sightings(spark, 50_000, chunk=0).coalesce(1).write.parquet(inbox)
    await_all([view.follow(watch_feed(spark, inbox), settings)])
    generate_distinct_sightings(spark, 30, chunk=1).repartition(10).write.parquet(
        inbox, mode="append"
    )
    with rows_moved() as metrics:
        await_all([view.follow(watch_feed(spark, inbox, files_per_batch=1), settings)])
        rows = view.read().collect()
    assert 0 < metrics["shuffled"] < 3000 and 0 < metrics["written"] < 3000
    assert sum(row.asDict().get("listing_count", 1) for row in rows) == 50_000


def test_small_feed_does_not_shuffle_or_rewrite_catalog(spark, tmp_path, rows_moved):
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.load(generate_distinct_sightings(spark, 50_000, chunk=0), "catalog")
    with rows_moved() as metrics:
        catalog.merge(generate_distinct_sightings(spark, 30, chunk=1), "feed")
        assert_rows_equal(
            catalog.read().groupBy("outcome").count(),
            [("kept", 49_970), ("updated", 30)],
        )
    assert metrics["shuffled"] < 1000 and metrics["written"] < 1000


def test_ranges_above_broadcast_limit_are_not_shuffled_per_batch(spark, rows_moved):
    catalog, batch = (
        with_price(generate_distinct_sightings(spark, *args))
        for args in [(50_000, 0), (30, 1)]
    )
    conf = {
        BROADCAST_LIMIT_SETTING: "100000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, conf):
        ranges = build_reference_ranges(catalog)
        with rows_moved() as metrics:
            assert (
                len(find_out_of_range(batch, ranges.narrowed_to(batch)).collect()) == 30
            )
    assert not ranges.is_small and metrics["shuffled"] < 100
