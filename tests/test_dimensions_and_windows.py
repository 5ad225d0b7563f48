import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from barflow.operators.common import with_predecessors
from barflow.operators.dimensions import facts_by_current_symbol, resolve_renames
from barflow.sinks.tables import exchange_dim_table


def _walk(edges, start):
    seen, node, hops = {start}, start, 0
    while node in edges:
        node = edges[node]
        hops += 1
        if node in seen:
            return None, None
        seen.add(node)
    return node, hops


def _profiles(spark, rows):
    return spark.createDataFrame(
        [(i, s, p, dt.datetime(2024, 1, 1) + dt.timedelta(days=d)) for i, (s, p, d) in enumerate(rows)],
        "profile_id bigint, symbol string, previous_symbol string, updated_at timestamp")


def test_rename_chains_and_cycles(spark):
    # Made-up ticker changes: a chain of four, a branch resolved by the latest version, a cycle, a self-edge.
    rows = [("B", "A", 1), ("C", "B", 2), ("D", "C", 3), ("E", "D", 4), ("X", "Q", 1), ("Y", "Q", 2),
            ("M", "N", 1), ("N", "M", 2), ("K", "L", 1), ("L", "L", 2), (" e ", None, 5)]
    got = {r.symbol: (r.current_symbol, r.hops) for r in resolve_renames(_profiles(spark, rows)).collect()}
    assert got["A"] == ("E", 4) and got["C"] == ("E", 2) and got["E"] == ("E", 0)
    assert got["Q"] == ("Y", 1) and got["X"] == ("X", 0)
    assert got["M"] == (None, None) and got["N"] == (None, None)
    assert got["K"] == ("K", 0) and got["L"] == (None, None)


def test_block_layout_gives_the_same_trailing_window(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows = [(s, base + dt.timedelta(days=rng.randrange(40), minutes=rng.randrange(600)), rng.random())
            for s in ("A", "B", "C") for _ in range(700)]
    df = spark.createDataFrame(rows, "symbol string, date timestamp_ntz, close double").dropDuplicates(["symbol", "date"])
    reach = 9
    laid = with_predecessors(df, ["symbol"], F.to_date("date"), ["date"], reach=reach, block=64)
    w = Window.partitionBy("symbol", "_block").orderBy("_pos").rowsBetween(-reach, 0)
    got = laid.select("symbol", "date", F.sum("close").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"),
                      "_copy").where(~F.col("_copy")).drop("_copy")
    ref = df.select("symbol", "date", F.sum("close").over(Window.partitionBy("symbol").orderBy("date")
                                                           .rowsBetween(-reach, 0)).alias("s"),
                    F.count(F.lit(1)).over(Window.partitionBy("symbol").orderBy("date").rowsBetween(-reach, 0))
                    .alias("n"))
    a = sorted((r.symbol, r.date, round(r.s, 9), r.n) for r in got.collect())
    b = sorted((r.symbol, r.date, round(r.s, 9), r.n) for r in ref.collect())
    assert a == b


def test_facts_take_the_current_ticker(spark):
    resolution = resolve_renames(_profiles(spark, [("B", "A", 1), ("C", "B", 2), ("M", "N", 1), ("N", "M", 2)]))
    facts = spark.createDataFrame([(dt.datetime(2024, 1, 15), s, 1.0, 2.0) for s in (" a", "B", "C", "M", "Z")],
                                  "date timestamp_ntz, symbol string, close double, volume double")
    found = {r.symbol: r.current_symbol for r in facts_by_current_symbol(facts, resolution).collect()}
    assert found == {" a": "C", "B": "C", "C": "C", "M": "M", "Z": "Z"}


def test_an_older_version_replaces_no_newer_one_in_a_dimension(spark, scratch):
    table = exchange_dim_table(f"{scratch}/exchanges")
    for batch, (country, day) in enumerate([("old", 2), ("new", 3), ("older", 1)]):
        table.write_batch(spark.createDataFrame([("X", country, "PLN", dt.datetime(2024, 1, day), batch)],
                                                "exchange string, country string, currency string, "
                                                "updated_at timestamp, venue_id long"), batch)
    assert [r.country for r in table.read(spark).collect()] == ["new"]
