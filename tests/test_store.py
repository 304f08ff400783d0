"""Stored tables stay readable while other jobs replace them.  All rows are made up."""

from fleetlens.session import run_concurrently
from fleetlens.sources import store


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_returned_table_outlives_its_replacement(spark):
    make = lambda *n: spark.createDataFrame([(i, "x") for i in n], "n int, part string")
    assert store.read(spark, "kept") is None
    first = store.replace(make(1, 2), "kept")
    seen = store.read(spark, "kept")
    second = store.replace(seen.union(make(3)), "kept")
    assert rows(first) == rows(seen) == [(1, "x"), (2, "x")]
    assert rows(store.read(spark, "kept")) == rows(second) == [(1, "x"), (2, "x"), (3, "x")]
    assert store.replace(make(), "kept").count() == store.read(spark, "kept").count() == 0


def test_one_value_is_replaced_and_the_others_stay(spark):
    make = lambda *r: spark.createDataFrame(r, "n int, day string")
    store.replace(make((1, "a"), (2, "b"), (3, None)), "days", ("day",))
    old = store.replace_partition(make((4, "a")), "days", "day", "a")
    assert rows(store.read(spark, "days").filter("day is not null")) == [(2, "b"), (4, "a")]
    assert store.replace_partition(make(), "days", "day", "a").count() == 0
    assert rows(old) == [(4, "a")] and {r.n for r in store.read(spark, "days").collect()} == {2, 3}
    store.replace(make((5, "a")), "days", ("day",))
    assert rows(store.read(spark, "days")) == [(5, "a")]


def test_jobs_may_write_one_table_side_by_side(spark):
    one = lambda n: store.replace(spark.range(n, n + 1), "shared").count() and store.append(spark.range(n, n + 1), "log")
    run_concurrently([lambda n=n: one(n) for n in range(8)])
    assert store.read(spark, "shared").count() == 1
    assert rows(store.read_log(spark, "log")) == [(n,) for n in range(8)]
