"""Queries checked against plain-Python versions computed row by row from the same tables
(small scale and the odd tables with nulls and repeats)."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from tillhouse.plans import queries as Q


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_currency_rates_by_hand(spark, data_dir, scale):
    folder = str(data_dir / scale)
    expected = set()
    seen = set()
    for r in _rows(folder, "rate_payloads"):
        if r["src_file"] in seen:
            continue
        seen.add(r["src_file"])
        reply = json.loads(r["reply"], parse_float=Decimal, parse_int=Decimal)
        for code, q in reply["rates"].items():
            rate = None
            if isinstance(q, Decimal) and q != 0:
                rate = (Decimal(1) / q).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
            expected.add((r["src_file"], code, rate, reply["base"]))
    got = {(x["src_file"], x["crncy_cd"], x["rate_to_base"], x["base"]) for x in Q.currency_rates(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_weather_by_hand(spark, data_dir, scale):
    folder = str(data_dir / scale)
    two = Decimal("0.01")

    def total(xs):
        return sum(xs, Decimal(0)).quantize(two, rounding=ROUND_HALF_UP) if xs else None

    expected = []
    for r in _rows(folder, "weather_payloads"):
        reply = json.loads(r["reply"], parse_float=Decimal, parse_int=Decimal)
        h = reply.get("hourly") if isinstance(reply, dict) else None
        if not isinstance(h, dict):
            continue
        arrays = [h.get(k) or [] for k in ("temperature_2m", "rain", "showers", "snowfall")]
        if any(v is None for a in arrays for v in a):
            continue
        t, rain, showers, snow = arrays
        mean = (sum(t, Decimal(0)) / len(t)).quantize(two, rounding=ROUND_HALF_UP) if t else None
        expected.append((r["weather_date"], r["latitude"], r["longitude"], mean, total(rain), total(showers), total(snow)))
    got = [(str(x["weather_date"]), x["latitude"], x["longitude"], x["tmp_avg"], x["rain"], x["showers"], x["snowfall"])
           for x in Q.daily_weather(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batch_ids_by_hand(spark, data_dir, scale):
    import datetime as dt
    folder = str(data_dir / scale)
    files = {}
    for t in ["pos_lines", "customer_feed", "product_feed", "store_feed", "employee_feed", "promo_feed", "rate_payloads"]:
        for r in pq.read_table(f"{folder}/{t}.parquet", columns=["src_file", "arrived_at"]).to_pylist():
            files.setdefault(r["src_file"], []).append(r["arrived_at"])
    expected = set()
    for f, arrivals in files.items():
        stamp = dt.datetime.strptime(f.rsplit("_", 1)[1][:15], "%Y%m%dT%H%M%S").replace(tzinfo=dt.timezone.utc)
        expected.add((f.rsplit("_", 1)[0], f, int(stamp.timestamp()), len(set(arrivals)), len(arrivals)))
    got = {(r["feed"], r["src_file"], r["loaded_batch"], r["deliveries"], r["row_count"])
           for r in Q.batch_ids(spark, folder).collect()}
    assert got == expected


def _title(s: str) -> str:
    out, prev = [], None
    for ch in s:
        out.append(ch.upper() if prev is None or not prev.isalnum() else ch.lower())
        prev = ch
    return "".join(out)


def _clean_customer(r):
    import datetime as dt
    import re

    from tillhouse import catalog as C
    out = {}
    for col in C.CUSTOMERS.columns:
        v = r[col.name]
        base = v.strip() if v is not None else None
        bad = base is None or base == "" or (col.pattern is not None and not re.fullmatch(
            col.pattern.lstrip("^").rstrip("$"), base, flags=re.ASCII))
        if col.default is not None and bad:
            val = col.default
            if col.type == "date":
                val = dt.date.fromisoformat(val)
        elif base is None:
            val = None
        elif col.type == "date":
            try:
                val = dt.datetime.strptime(base, "%Y-%m-%d").date()
            except ValueError:
                val = None
        elif col.case == "upper":
            val = base.upper()
        elif col.case == "keep":
            val = base
        else:
            val = _title(base)
        out[col.name] = val
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_customers_by_hand(spark, data_dir, scale):
    import datetime as dt

    from tillhouse import catalog as C
    folder = str(data_dir / scale)
    best = {}
    for r in _rows(folder, "customer_feed"):
        c = _clean_customer(r)
        stamp = dt.datetime.strptime(r["src_file"].rsplit("_", 1)[1][:15], "%Y%m%dT%H%M%S")
        # Greatest row: latest stamp, then greatest values in column order with NULL lowest.
        rank = (stamp, *[(v is not None, v) for k, v in c.items() if k != "cstmr_id"])
        if c["cstmr_id"] not in best or rank > best[c["cstmr_id"]][0]:
            best[c["cstmr_id"]] = (rank, c)
    def key(t):
        return tuple((v is None, str(v)) for v in t)

    expected = sorted((tuple(c[n] for n in C.CUSTOMERS.names) for _, c in best.values()), key=key)
    got = sorted((tuple(r[n] for n in C.CUSTOMERS.names) for r in Q.clean_customers(spark, folder).collect()), key=key)
    assert got == expected
