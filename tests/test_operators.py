import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillhouse.operators import marts as M
from tillhouse.operators import quality as Q
from tillhouse.operators.enrich import currency_rates, daily_weather, store_locations, translate_locations
from tillhouse.operators.fact import fact_measures, fact_upsert, with_arrival
from tillhouse.operators.marts import peer_average


def test_fact_measures_worked_example(spark):
    df = spark.createDataFrame([("19.99", "1.086957", "0.25", 3, "6.50", "44.98")],
                               "p string, r string, d string, q bigint, c string, t string")
    m = fact_measures(*[F.col(c).cast("decimal(38,9)") if c != "q" else F.col(c) for c in "prdqct"])
    r = df.select(*[v.alias(k) for k, v in m.items()]).first()
    assert [r[k] for k in m] == [3, Decimal("21.728270430"), Decimal("5.430000000"), Decimal("16.300000000"),
                                 Decimal("48.890000000"), Decimal("16.300000000"), Decimal("19.500000000"),
                                 Decimal("29.390000000"), Decimal("48.891325860")]


def test_fact_upsert_latest_date_wins_and_incoming_wins_ties(spark):
    t = lambda h: dt.datetime(2024, 1, 1, h)  # an hour of one day
    rows = []
    for case, hour in (("a", 9), ("b", 10), ("c", 11)):
        rows.append((case, t(10), ("1", "f1"), "f1", 1))
        rows.append((case, t(hour), ("2", "f2"), "f2", 2))
    df = spark.createDataFrame(rows, "trn_id string, trn_date timestamp, _order struct<a:string,f:string>, "
                                     "src_file string, v int")
    expected = {"a": ("f1", "f1", 2), "b": ("f2", "f1", 2), "c": ("f2", "f1", 2)}
    lines = with_arrival(df, ["v"])
    merged = [fact_upsert(lines), fact_upsert(fact_upsert(lines.filter("v = 1")).unionByName(lines.filter("v = 2")))]
    for result in merged:
        assert {r["trn_id"]: (r["src_file"], r["created_src_file"], r["l_v"]) for r in result.collect()} == expected


def test_currency_rates_exact_and_null_for_zero(spark):
    df = spark.createDataFrame([('{"base":"USD","rates":{"EUR":0.92,"XXX":0,"BAD":"x"}}', "c_20240101T000000.csv")],
                               "reply string, src_file string")
    got = {r["crncy_cd"]: r["rate_to_base"] for r in currency_rates(df).collect()}
    assert got == {"EUR": Decimal("1.086957"), "XXX": None, "BAD": None}


def test_daily_weather_worked_example_and_dropped_days(spark):
    ok = '{"hourly":{"temperature_2m":[10,11,13],"rain":[0,1.5,0.25],"showers":[2],"snowfall":[]}}'
    null_hour = '{"hourly":{"temperature_2m":[10,null],"rain":[0,0],"showers":[0,0],"snowfall":[0,0]}}'
    df = spark.createDataFrame([("2024-01-01", "c", "k", 1.0, 2.0, ok, None), ("2024-01-01", "c", "k", 1.0, 2.0, null_hour, None),
                                ("2024-01-01", "c", "k", 1.0, 2.0, '{"error":true}', None)],
                               "weather_date string, city string, country string, latitude double, longitude double, "
                               "reply string, fetched_at timestamp")
    got = [(r["tmp_avg"], r["rain"], r["prcp"], r["showers"], r["snowfall"]) for r in daily_weather(df).collect()]
    assert got == [(Decimal("11.33"), Decimal("1.75"), Decimal("1.75"), Decimal("2.00"), None)]


def test_store_locations_and_translation(spark):
    stores = spark.createDataFrame([("A", "X", Decimal("1"), Decimal("2")), ("Unknown", "Unknown", Decimal("3"), Decimal("4")),
                                    ("Unknown", "Y", Decimal("5"), Decimal("6")), ("Unknown", "Unknown", Decimal("7"), Decimal("8"))],
                                   "str_city string, str_cntry string, str_lat decimal(38,9), str_lon decimal(38,9)")
    places = spark.createDataFrame([(Decimal("3"), Decimal("4"), None, "Town", None)],
                                   "lat decimal(10,6), lon decimal(10,6), city string, town string, country string")
    pairs = store_locations(stores, places)
    assert sorted(tuple(r) for r in pairs.collect()) == [("A", "X"), ("Town", "Unknown")]
    dictionary = spark.createDataFrame([("A", "Ay"), ("Town", "Tee")], "original string, translated string")
    tr = sorted(tuple(r) for r in translate_locations(pairs, dictionary).collect())
    assert tr == [("A", "X", "Ay", "Unknown"), ("Town", "Unknown", "Tee", "Unknown")]


def test_peer_average_leaves_one_out(spark):
    df = spark.createDataFrame([("a", 1, Decimal(100)), ("b", 1, Decimal(200)), ("c", 1, Decimal(600)), ("d", 2, Decimal(5))],
                               "s string, month int, store_sales decimal(38,9)")
    got = {r["s"]: r["avg_other_store_sales"] for r in peer_average(df, period=("month",)).collect()}
    assert got == {"a": Decimal("400.00"), "b": Decimal("350.00"), "c": Decimal("150.00"), "d": None}


def test_bands(spark):
    df = spark.createDataFrame([(20.0, 0.0, 17), (25.0, 5.0, 18), (30.0, 20.0, 65), (None, None, None)],
                               "t double, p double, age int")
    got = [tuple(r) for r in df.select(M.temperature_band(F.col("t")), M.precipitation_band(F.col("p")),
                                       M.age_band(F.col("age"))).collect()]
    assert got == [("20-25°C", "0", "<18"), ("20-25°C", "0-5", "18-24"), ("25-30°C", "10-20", "65+"),
                   (">30°C", ">20", "65+")]


def test_segments(spark):
    as_of = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(1, dt.date(2022, 12, 31)), (1, dt.date(2023, 1, 1)), (3, dt.date(2023, 6, 1)),
                                (7, dt.date(2023, 6, 1)), (11, dt.date(2023, 6, 1)), (None, None)],
                               "n bigint, last date")
    got = [r[0] for r in df.select(M.segment(F.col("n"), F.col("last"), F.lit(as_of))).collect()]
    assert got == ["Sleeper", "New Buyer", "Returning 1", "Returning 2", "Top Buyer", "No Order"]


def test_invalid_percent_limit(spark):
    rows = [("f", "bad") if i < 2 else ("f", "a@b.cd") for i in range(10)] + \
           [("g", "bad") if i < 3 else ("g", "a@b.cd") for i in range(10)]
    df = spark.createDataFrame(rows, "src_file string, e string")
    chk = Q.check_invalid_percent_check("e", r"^[a-z]+@[a-z]+\.[a-z]{2,4}$", 30.0)
    got = {r["src_file"]: (r["value"], r["passed"]) for r in Q.evaluate(df, [chk], by=["src_file"]).collect()}
    assert got == {"f": (20.0, True), "g": (30.0, False)}


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([("1", "F"), ("", "x"), (None, "M"), ("1", "F")], "k string, g string")
    report = {r["check"]: r["passed"] for r in Q.evaluate(df, [Q.check_missing_check("k"),
                                                               Q.check_allowed_check("g", ("F", "M")),
                                                               Q.check_row_count_check()]).collect()}
    assert report == {"missing_count": False, "invalid_count_values": False, "row_count": True}
    assert Q.check_unique(df, ["k"]).first()["value"] == 1
