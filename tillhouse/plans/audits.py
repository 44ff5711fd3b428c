"""Where data came from and what is wrong with it, for the people who send and maintain it.

Each query takes the session and the folder of raw feed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import catalog as C
from tillhouse.operators.quality import offending_values
from tillhouse.operators.scd import CREATED, START, UPDATED
from tillhouse.plans.dimensions import promotion_inverted
from tillhouse.plans.warehouse import warehouse
from tillhouse.sources.feeds import read_table


def dimension_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For every dimension row the batch file that created it and the one that last changed it."""
    wh = warehouse(spark, folder)
    parts = []
    for load in (wh.customers, wh.products, wh.stores, wh.discounts, wh.currency, wh.employees):
        key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in load.spec.natural_key])
        start = F.col(START) if load.spec.history == "scd2" else F.lit(None)
        parts.append(load.dimension.select(F.lit(load.spec.name).alias("dimension"), key.alias("natural_key"),
                                           start.cast("timestamp").alias(START), CREATED, UPDATED))
    return reduce(DataFrame.unionByName, parts)


def rejected_file_values(spark: SparkSession, folder: str) -> DataFrame:
    """The values for which batch files fail their landing checks, so that the sender can correct them."""
    late_start = ("dscnt_end_date", "order", promotion_inverted())
    feeds = [(C.TRANSACTIONS, {"required": C.TRANSACTIONS_LANDING_REQUIRED}), (C.CUSTOMERS, {"tolerances": C.INVALID_PERCENT_LIMITS}),
             (C.PRODUCTS, {}), (C.STORES, {}), (C.EMPLOYEES, {}), (C.DISCOUNTS, {"extra": [late_start]})]
    found = [offending_values(read_table(spark, folder, spec.feed), spec, **how).select(F.lit(spec.feed).alias("table"), "*")
             for spec, how in feeds]
    return reduce(DataFrame.unionByName, found)


def unknown_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """The customers, products, stores, employees and currencies that rejected sales name although no
    dimension knew them at the sale. ``known_otherwise`` marks those known at another time."""
    wh = warehouse(spark, folder)
    kinds = [("customer", "cstmr_id", wh.customers, "cstmr_id"), ("product", "prd_id", wh.products, "prd_id"),
             ("store", "str_id", wh.stores, "str_id"), ("employee", "emply_id", wh.employees, "emply_id"),
             ("currency", "crncy", wh.currency, "crncy_cd")]
    unknown = F.array_compact(F.array(*[F.when(~F.col(f"is_valid_{c}"), F.struct(F.lit(kind).alias("kind"), F.col(f"trn_{c}").alias("id")))
                                        for kind, c, _, _ in kinds]))
    named = (wh.rejected.select(F.explode(unknown).alias("u"), F.to_date("trn_date").alias("day")).groupBy("u.kind", "u.id")
             .agg(F.count(F.lit(1)).alias("lines"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    known = reduce(DataFrame.unionByName, [load.dimension.select(F.lit(kind).alias("kind"), F.col(key).alias("id")).distinct()
                                           for kind, _, load, key in kinds])
    return (named.join(known.withColumn("known", F.lit(True)), ["kind", "id"], "left")
            .select("kind", "id", "lines", "first_day", "last_day", F.col("known").isNotNull().alias("known_otherwise")))
