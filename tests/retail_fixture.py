"""A tiny retail warehouse written by the tests: one customer, product, store, employee
and currency, two overlapping promotions, a day of weather, and point-of-sale lines that
each exercise one validation rule. All names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tillhouse import catalog as C

T0 = dt.datetime(2024, 1, 1, 1, 0, 0)
SALE = "2024-03-05 10:00:00"


def _feed(spark, path, spec_cols, rows, src_file, arrived=T0):
    schema = ", ".join(f"{c} string" for c in spec_cols) + ", src_file string, arrived_at timestamp"
    spark.createDataFrame([(*r, src_file, arrived) for r in rows], schema).write.mode("overwrite").parquet(path)


def hourly(temps, rain):
    n = len(temps)
    return json.dumps({"hourly": {"time": [f"T{i}" for i in range(n)], "temperature_2m": temps, "rain": rain,
                                  "showers": [0] * n, "snowfall": [0] * n}})


BASE_LINE = dict(trn_invc_id="INV-1", trn_line="1", trn_cstmr_id="C1", trn_prd_id="P1", trn_sz="s", trn_cl="red",
                 trn_unit_prc="10.00", trn_qty="2", trn_date=SALE, trn_dscnt="0.2", trn_line_ttl=None, trn_str_id="S1",
                 trn_emply_id="E1", trn_crncy="usd", trn_crncy_sbl=None, trn_sku=None, trn_type=None,
                 trn_pymnt_mthd="cash", trn_invc_ttl=None)


def write_retail(spark, folder: str, lines: dict[str, dict]) -> None:
    """``lines`` maps an invoice id to overrides of BASE_LINE; each invoice is one file."""
    _feed(spark, f"{folder}/customer_feed.parquet", C.CUSTOMERS.names,
          [("C1", "ana", "ana@x.test", "555 1234", "vesford", "mirathal", "F", "1990-01-30", "pilot")],
          "customers_20240101T010000.csv")
    _feed(spark, f"{folder}/product_feed.parquet", C.PRODUCTS.names,
          [("P1", "Apparel", "Shirts", "", "", "", "", "shirt", "", "RED|BLUE", "S|M", "6.50")],
          "products_20240101T010000.csv")
    _feed(spark, f"{folder}/store_feed.parquet", C.STORES.names,
          [("S1", "mirathal", "vesford", "main", "12", "100", "10.500000", "-20.250000")],
          "stores_20240101T010000.csv")
    _feed(spark, f"{folder}/employee_feed.parquet", C.EMPLOYEES.names, [("E1", "S1", "bo", "clerk")],
          "employees_20240101T010000.csv")
    _feed(spark, f"{folder}/promo_feed.parquet", C.DISCOUNTS.names,
          [("2000-01-01", "", "0.2", "Always", "", ""), ("2024-03-01", "2024-03-31", "0.2", "Shirts", "Apparel", "Shirts"),
           ("2001-01-01", "", "0.0", "None", "Unknown", "Unknown")],
          "discounts_20240101T010000.csv")
    spark.createDataFrame([('{"base":"USD","date":"2024-01-01","rates":{"USD":1,"EUR":0.92,"XXX":0}}',
                            "currency_20240101T000100.csv", T0)],
                          "reply string, src_file string, arrived_at timestamp") \
        .write.mode("overwrite").parquet(f"{folder}/rate_payloads.parquet")
    spark.createDataFrame([("USD", "US dollar", "$"), ("EUR", "Euro", None)], "currency_code string, name string, symbol string") \
        .write.mode("overwrite").parquet(f"{folder}/currency_names.parquet")
    spark.createDataFrame([("2024-03-05", "Vesford", "Mirathal", 10.5, -20.25, hourly([10, 11, 13], [0, 1.5, 0.25]),
                            T0)],
                          "weather_date string, city string, country string, latitude double, longitude double, "
                          "reply string, fetched_at timestamp") \
        .write.mode("overwrite").parquet(f"{folder}/weather_payloads.parquet")
    spark.createDataFrame([], "lat decimal(10,6), lon decimal(10,6), city string, town string, country string") \
        .write.mode("overwrite").parquet(f"{folder}/geo_places.parquet")
    spark.createDataFrame([("Vesford", "Vesford Town"), ("Mirathal", "Mirathal Land")], "original string, translated string") \
        .write.mode("overwrite").parquet(f"{folder}/place_names.parquet")
    rows = []
    for i, (invoice, over) in enumerate(lines.items()):
        line = {**BASE_LINE, "trn_invc_id": invoice, **over}
        rows.append((*[line[c] for c in C.TRANSACTIONS.names], f"transactions_202403{5 + i:02d}T230000.csv",
                     dt.datetime(2024, 3, 5 + i, 23, 30)))
    schema = ", ".join(f"{c} string" for c in C.TRANSACTIONS.names) + ", src_file string, arrived_at timestamp"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/pos_lines.parquet")
