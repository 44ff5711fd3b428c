"""Feed files written by the warehouse for its later loads. Places and weather are made up for the tests."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

from retail_fixture import hourly

from tillhouse.plans import feed_files as FF

ODD = ' Vel,"x"\nford\r\n é 北 '


def test_weather_by_fetch_hour(spark, tmp_path):
    at = dt.datetime(2024, 3, 5, 10)
    rows = [("2024-03-04", ODD, "", 1.5, 2.0, hourly([10, 12], [0, 1]), at), ("2024-03-04", "late", None, 1.5, 2.0, hourly([20, 22], [0, 3]), at.replace(minute=59)),
            ("2024-03-04", ODD, "", 1.5, 3.0, hourly([1], [0]), at), ("2024-03-04", "x", "y", 1.5, 2.0, '{"error": true}', at.replace(hour=12)),
            ("2024-03-04", "x", "y", 1.5, 2.0, hourly([5], [0]), at.replace(hour=13))]
    spark.createDataFrame(rows, "weather_date string, city string, country string, latitude double, longitude double, reply string, "
                                "fetched_at timestamp").repartition(3).write.parquet(f"{tmp_path}/weather_payloads.parquet")
    got = {(r.batch, r.longitude): (r.city, r.country, r.temperature_avg, r.precipitation) for r in FF.weather_feed_files(spark, str(tmp_path)).collect()}
    hour = int(at.replace(tzinfo=dt.timezone.utc).timestamp())
    assert got == {(hour, 2.0): ("late", None, Decimal(21), Decimal(3)), (hour, 3.0): (ODD, None, Decimal(1), Decimal(0)),
                   (hour + 3 * 3600, 2.0): ("x", "y", Decimal(5), Decimal(0))}


def test_each_place_stands_in_one_file(spark, tmp_path):
    def pairs(*rows):
        return spark.createDataFrame([(f, (dt.datetime(2024, 1, day), f), city, country) for f, day, city, country in rows],
                                     "src_file string, _order struct<arrived_at:timestamp,src_file:string>, city string, country string")

    words = spark.createDataFrame([("Vesford", "Vesford Town"), ("Ån", "An")], "original string, translated string")
    customers = [("customers_20240101T010000.csv", 1, "Vesford", "Ån"), ("customers_20240103T010000.csv", 3, "Vesford", "Ån"),
                 ("customers_20240103T010000.csv", 3, ODD, "Unknown")]
    stores = [("stores_20240102T020000.csv", 2, "Vesford", "Ån"), ("stores_20240102T020000.csv", 2, "Ån", "Vesford")]
    root = str(tmp_path)

    def files():
        return sorted(tuple(r) for r in FF.read_files(spark, root, "locations", FF.PLACES).select("src_file", *FF.PLACES).collect())

    FF.write_new_places(pairs(*customers), words, root)
    FF.write_new_places(pairs(*stores), words, root)
    expected = [("customers_20240101T010000.csv", "Vesford", "Ån", "Vesford Town", "An"), ("customers_20240103T010000.csv", ODD, "Unknown", "Unknown", "Unknown"),
                ("stores_20240102T020000.csv", "Ån", "Vesford", "An", "Vesford Town")]
    assert files() == expected
    FF.write_new_places(pairs(*customers, *stores), words, root)
    assert files() == expected
    FF.write_new_places(pairs(("stores_20240102T020000.csv", 2, "Newton", "Ån")), words, root)
    assert files() == sorted([*expected, ("stores_20240102T020000.csv", "Newton", "Ån", "Unknown", "An")])
    assert Path(root, "raw/locations/2024/01/02/02/stores_20240102T020000.csv").exists()
