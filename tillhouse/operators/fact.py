"""Fact keys, USD measures and the line upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.validate import FRACTION, OUT, PRICE, QTY, RATE, TOTAL

MEASURES = ("trn_sale_qty", "trn_reg_unit_prc", "trn_dscnt_unit_prc", "trn_net_unit_prc", "trn_ext_sale_dol",
            "trn_ext_dscnt_dol", "trn_ext_cost_dol", "trn_ext_grs_prft_dol", "trn_line_ttl")


def trn_id(invoice: Column, line: Column) -> Column:
    """Invoice, '_', line."""
    return F.concat(invoice, F.lit("_"), line.cast("string"))


def fact_keys(date: Column) -> dict[str, Column]:
    """The sale time as ``HH:mm:ss`` and the date key ``yyyyMMdd`` (strings)."""
    return {"trn_hr": F.date_format(date, "HH:mm:ss"), "trn_dt_key": F.date_format(date, "yyyyMMdd")}


def _times(unit: Column, qty: Column) -> Column:
    """``unit`` (24 decimals) times ``qty``, exactly. The product would need more than 38 digits,
    so the first nine decimals and the rest are multiplied apart and added."""
    unit = unit.try_cast("decimal(37,24)")
    head = unit.try_cast("decimal(22,9)")
    tail = (unit - head).try_cast("decimal(24,24)")
    return ((head * qty).try_cast("decimal(22,9)") + tail * qty).try_cast("decimal(37,24)")


def fact_measures(price: Column, rate: Column, discount: Column, qty: Column, cost: Column,
                  line_total: Column) -> dict[str, Column]:
    """Quantity and eight USD money measures; cost is not converted.

    Exact decimal products, rounded half away from zero to cents; see ``validate`` for widths.
    """
    r = rate.try_cast(RATE)
    d = discount.try_cast(FRACTION)
    keep = (F.lit(1) - d).try_cast(FRACTION)
    q = qty.try_cast(QTY)
    unit = (price.try_cast(PRICE) * r).try_cast("decimal(27,15)")
    net, off = unit * keep, unit * d
    sale, discounted = _times(net, q), _times(off, q)
    cost_q = (cost.try_cast(PRICE) * q).try_cast("decimal(22,9)")
    return {
        "trn_sale_qty": qty.cast("bigint"),
        "trn_reg_unit_prc": unit.cast(OUT),
        "trn_dscnt_unit_prc": F.round(off, 2).cast(OUT),
        "trn_net_unit_prc": F.round(net, 2).cast(OUT),
        "trn_ext_sale_dol": F.round(sale, 2).cast(OUT),
        "trn_ext_dscnt_dol": F.round(discounted, 2).cast(OUT),
        "trn_ext_cost_dol": F.round(cost_q, 2).cast(OUT),
        "trn_ext_grs_prft_dol": F.round(sale - cost_q, 2).cast(OUT),
        "trn_line_ttl": (line_total.try_cast(TOTAL) * r).cast(OUT),
    }


def with_arrival(lines: DataFrame, latest: Sequence[str], order: str = "_order") -> DataFrame:
    """Accepted lines as rows that :func:`fact_upsert` merges: each line is also the latest-arriving
    one so far (``l_`` columns) and the first to bring its id (``created_`` columns)."""
    return lines.withColumns({f"l_{c}": F.col(c) for c in latest} | {
        "l_order": F.col(order), "created_src_file": F.col("src_file"), "created_order": F.col(order)})


def fact_upsert(rows: DataFrame, key: str = "trn_id", date: str = "trn_date", order: str = "_order") -> DataFrame:
    """M6: one row per ``key``; the latest ``date`` wins and, at equal dates, the row that arrived
    later. The ``l_`` columns come from the row that arrived last, whatever its date, and the
    ``created_`` columns from the first. Rows are those of :func:`with_arrival` or earlier results,
    so files may be merged one by one or all at once with the same outcome.

    One ``groupBy(key)`` with ``max_by``/``min_by`` on structs: partial aggregation before
    the shuffle, whole rows picked (never column by column).
    """
    latest = [c for c in rows.columns if c.startswith("l_")]
    created = ["created_src_file", "created_order"]
    kept = [c for c in rows.columns if c not in (key, *latest, *created)]
    best = rows.groupBy(key).agg(
        F.max_by(F.struct(*kept), F.struct(date, order)).alias("k"),
        F.max_by(F.struct(*latest), "l_order").alias("l"),
        F.min_by(F.struct(*created), "created_order").alias("c"))
    return best.select(key, *[F.col(s)[c].alias(c) for s, cs in (("k", kept), ("l", latest), ("c", created)) for c in cs])
