"""The per-key SCD2 fold against the worked case and against a plain sequential
application of the version rules on random batches (a brute-force version)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillhouse.functions.dates import OPEN_END, SINCE_ALWAYS
from tillhouse.operators.scd import END, START, explode_versions, scd1_fold, scd2_fold

ONE = dt.timedelta(seconds=1)


def _events(spark, rows):
    """rows: (arrival, key, batch_time, value, is_first_file)."""
    data = [(k, v, (dt.datetime(2030, 1, 1) + dt.timedelta(hours=a), f"f{a:04d}"),
             SINCE_ALWAYS if first else t, f"f{a:04d}") for a, k, t, v, first in rows]
    return spark.createDataFrame(data, "k string, v string, _order struct<arrived_at:timestamp,src_file:string>, "
                                       "_t timestamp, src_file string")


def _versions(spark, rows):
    folded = scd2_fold(_events(spark, rows), ["k"], ["v"], ["v"])
    out = explode_versions(folded, ["k"], ["v"])
    return sorted(((r["k"], r["v"], r["effective_start_date"], r["effective_end_date"], r["flag_active"])
                   for r in out.collect()), key=lambda x: (x[0], x[2]))


def brute_force(rows):
    """Apply batch rows one at a time, in arrival order, with the documented rules."""
    dims: dict[str, dict[dt.datetime, str]] = {}
    for _, k, t, v, first in sorted(rows):
        t = SINCE_ALWAYS if first else t
        versions = dims.setdefault(k, {})
        starts = sorted(versions)
        before = [s for s in starts if s <= t]
        after = [s for s in starts if s > t]
        if not starts:
            versions[t] = v
        elif before and before[-1] == t:
            versions[t] = v
        elif not after and versions[before[-1]] == v:
            continue
        else:
            versions[t] = v
    out = []
    for k, versions in dims.items():
        starts = sorted(versions)
        for i, s in enumerate(starts):
            end = starts[i + 1] - ONE if i + 1 < len(starts) else OPEN_END
            out.append((k, versions[s], s, end, "1" if i + 1 == len(starts) else "0"))
    return sorted(out, key=lambda x: (x[0], x[2]))


def test_worked_case_with_late_and_replayed_batches(spark):
    d = lambda m: dt.datetime(2024, m, 1)  # midnight on the 1st of month m
    rows = [(0, "K", d(1), "A", True), (1, "K", d(3), "C", False), (2, "K", d(4), "C", False),
            (3, "K", d(2), "B", False)]
    assert _versions(spark, rows) == [
        ("K", "A", SINCE_ALWAYS, d(2) - ONE, "0"), ("K", "B", d(2), d(3) - ONE, "0"), ("K", "C", d(3), OPEN_END, "1")]
    rows += [(4, "K", d(2), "B", False)]
    assert _versions(spark, rows)[1] == ("K", "B", d(2), d(3) - ONE, "0")
    rows += [(5, "K", d(2), "X", False)]
    assert _versions(spark, rows)[1] == ("K", "X", d(2), d(3) - ONE, "0")


def test_null_attributes_compare_equal(spark):
    d = dt.datetime(2024, 5, 1)
    rows = [(0, "K", d, None, True), (1, "K", d + ONE * 10, None, False)]
    assert len(_versions(spark, rows)) == 1


def test_fold_equals_sequential_application_on_random_batches(spark):
    rng = random.Random(7)
    rows = []
    times = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(8)]
    for arrival in range(40):
        t = rng.choice(times)
        for k in rng.sample(["a", "b", "c", "d"], rng.randint(1, 3)):
            rows.append((arrival, k, t, rng.choice(["x", "y", None]), arrival == 0))
    expected = brute_force(rows)
    assert _versions(spark, rows) == expected
    starts = {}
    for k, _, s, e, _ in expected:
        assert s <= e
        starts.setdefault(k, []).append((s, e))
    for k, iv in starts.items():
        iv.sort()
        assert all(iv[i][1] < iv[i + 1][0] for i in range(len(iv) - 1))


def test_scd1_keeps_last_applied_row_including_nulls(spark):
    df = spark.createDataFrame([("e1", "A", 1, "f1"), ("e1", None, 2, "f2"), ("e2", "B", 1, "f1")],
                               "k string, v string, _order int, src_file string")
    assert sorted(tuple(r) for r in scd1_fold(df, ["k"], ["v"]).collect()) == [
        ("e1", None, "f1", "f2"), ("e2", "B", "f1", "f1")]
    stored = spark.createDataFrame([("e2", "Y", "f0", "f0"), ("e3", "Z", "f0", "f0")],
                                   "k string, v string, created_file string, updated_file string")
    merged = scd1_fold(df, ["k"], ["v"], initial=stored)
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("e1", None, "f1", "f2"), ("e2", "B", "f0", "f1"), ("e3", "Z", "f0", "f0")]


def test_point_in_time_lookup_after_late_batch(spark):
    from tillhouse.operators.joins import point_in_time_join

    d = lambda m: dt.datetime(2024, m, 1)  # midnight on the 1st of month m
    rows = [(0, "K", d(1), "A", True), (1, "K", d(3), "C", False), (3, "K", d(2), "B", False)]
    dim = explode_versions(scd2_fold(_events(spark, rows), ["k"], ["v"], ["v"]), ["k"], ["v"])
    sales = spark.createDataFrame([("K", dt.datetime(2024, 2, 29, 23, 59, 59, 500000)), ("K", dt.datetime(2024, 3, 1))],
                                  "key string, at timestamp")
    got = point_in_time_join(sales, dim, [("key", "k")], F.col("at"), ["v"], "c_").orderBy("at").collect()
    assert [r["c_v"] for r in got] == ["B", "C"]


def _history(spark):
    d = lambda m: dt.datetime(2024, m, 1)  # midnight on the 1st of month m
    rows = [(0, "K", d(1), "A", True), (1, "K", d(3), "C", False), (2, "K", d(4), "C", False), (3, "K", d(2), "B", False),
            (4, "K", d(2), "X", False)]
    return explode_versions(scd2_fold(_events(spark, rows), ["k"], ["v"], ["v"]), ["k"], ["v"])


def test_versions_name_the_files_that_created_and_last_changed_them(spark):
    got = [(r["v"], r["created_file"], r["updated_file"]) for r in _history(spark).orderBy("effective_start_date").collect()]
    # File 3 came late and shortened A; file 4 replaced the version that file 3 had created.
    assert got == [("A", "f0000", "f0003"), ("X", "f0003", "f0004"), ("C", "f0001", "f0001")]


def test_as_of_join_equals_the_interval_test_and_ignores_stray_dates(spark):
    from tillhouse.operators.joins import as_of_join, asked_days, point_in_time_join, versions_of_days

    dim = _history(spark)
    times = [dt.datetime(1899, 12, 31), dt.datetime(2024, 1, 31, 23, 59, 59, 900000), dt.datetime(2024, 2, 1),
             dt.datetime(2024, 2, 29, 12), dt.datetime(2024, 3, 1), dt.datetime(9999, 12, 31), None]
    sales = spark.createDataFrame([(k, t) for t in times for k in ("K", "other", None)], "key string, at timestamp")
    got = as_of_join(sales, dim, ("key", "k"), "at", ["v"], "c_")
    ref = point_in_time_join(sales, dim, [("key", "k")], F.col("at"), ["v"], "c_")
    assert got.count() == ref.count() == len(times) * 3
    assert got.select(*ref.columns).exceptAll(ref).count() == 0
    days = asked_days(sales, "key", "at")
    assert versions_of_days(dim, "k", ["v"], days, "").count() <= days.count() + dim.count()


def test_versions_listed_by_group_equal_the_interval_test(spark):
    from tillhouse.operators.joins import point_in_time_join, point_in_time_join_within
    dim = spark.createDataFrame([("a", 1, dt.datetime(1900, 1, 1), dt.datetime(2024, 1, 9)), ("a", 2, dt.datetime(2024, 1, 10), dt.datetime(2261, 1, 1)),
                                 ("b", 3, dt.datetime(2024, 1, 5), dt.datetime(2261, 1, 1))], f"k string, v int, {START} timestamp, {END} timestamp")
    sales = spark.createDataFrame([("i1", "a", dt.datetime(2024, 1, 2)), ("i1", "a", dt.datetime(2024, 1, 12)), ("i1", "b", dt.datetime(2024, 1, 12)),
                                   ("i2", "b", dt.datetime(2024, 1, 2)), ("i2", "c", dt.datetime(2024, 1, 2)), ("i3", "a", None), (None, None, None)],
                                  "invoice string, key string, at timestamp")
    got = point_in_time_join_within(sales, dim, "invoice", ("key", "k"), "at", ["v"], "c_", asked=sales)
    ref = point_in_time_join(sales, dim, [("key", "k")], F.col("at"), ["v"], "c_").select(*got.columns)
    assert got.count() == ref.count() == 7 and got.exceptAll(ref).count() == 0
