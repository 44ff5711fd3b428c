"""Point-in-time, lookup and promotion joins.

Every range condition sits beside an equality, so Spark plans a hash or sort-merge join on
the equal key with the range as a residual filter — never a nested loop. Dimension sides
are left to Catalyst's size estimate and AQE's runtime statistics to broadcast
(``spark.sql.autoBroadcastJoinThreshold``); past that size the join shuffles on the key
and AQE splits skewed key partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import whole_seconds
from tillhouse.operators.scd import END, START


def prefixed(dim: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    return dim.select(*[F.col(c).alias(prefix + c) for c in columns])


def point_in_time_join(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], at: Column,
                       columns: Sequence[str], prefix: str, how: str = "left") -> DataFrame:
    """Attach the dimension version whose key equals and whose closed validity interval
    contains ``at`` cut to whole seconds. Dimension columns are renamed ``prefix + name``.
    The interval is tested against every version of the key, which suits keys with few versions;
    :func:`as_of_join` suits long histories."""
    wanted = list(dict.fromkeys([*[r for _, r in on], START, END, *columns]))
    d = prefixed(dim, prefix, wanted)
    probe = whole_seconds(at)
    cond = (d[prefix + START] <= probe) & (probe <= d[prefix + END])
    for left, right in on:
        cond = cond & (df[left] == d[prefix + right])
    return df.join(d, cond, how)


def point_in_time_join_within(df: DataFrame, dim: DataFrame, group: str, on: tuple[str, str], at: str, columns: Sequence[str],
                              prefix: str, asked: DataFrame) -> DataFrame:
    """J1 for wide rows that already lie together by ``group``, such as the lines of an invoice, and a
    dimension too large to send to every executor. Only ``asked``, the rows' values of ``group``, key and
    time, moves to the dimension; the versions found come back as one short list per group, so the wide
    rows stay where they are. Versions of a key must not overlap."""
    key = on[0]
    found = point_in_time_join(asked.select(group, key, at).dropna().distinct(), dim, [on], F.col(at), columns, prefix, "inner")
    versions = [c for c in found.columns if c.startswith(prefix)]
    lists = found.groupBy(F.col(group).alias("_group")).agg(F.collect_list(F.struct(key, at, *versions)).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v[key] == F.col(key)) & (v[at] == F.col(at)))
    chosen = df.join(lists, df[group] == lists["_group"], "left").withColumn("_version", F.try_element_at(valid, F.lit(1)))
    return chosen.select(*df.columns, *[F.col("_version")[c].alias(c) for c in versions])


def asked_days(lines: DataFrame, key: str, at: str) -> DataFrame:
    """The distinct (``key``, day of ``at``) pairs of ``lines``, reduced before the shuffle."""
    return lines.select(F.col(key).alias("_key"), F.to_date(whole_seconds(F.col(at))).alias("_day")).distinct().dropna()


def versions_of_days(dim: DataFrame, key: str, columns: Sequence[str], days: DataFrame, prefix: str) -> DataFrame:
    """For each (``_key``, ``_day``) of ``days``, the versions valid at some moment of that day.

    Versions and midnights are put in one time order per key; the last version at or before a
    midnight is valid then, and versions that start later on a day count for it too. The result
    has one row per asked day plus one per version start, however long the versions last."""
    wanted = list(dict.fromkeys([key, START, END, *columns]))
    starts = dim.select(F.col(key).alias("_key"), F.col(START).alias("_at"),
                        F.struct(*[F.col(c).alias(prefix + c) for c in wanted]).alias("_v"))
    midnights = days.select("_key", F.col("_day").cast("timestamp").alias("_at"), "_day")
    by_time = (Window.partitionBy("_key").orderBy("_at", F.col("_day").isNotNull())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_midnight = (starts.unionByName(midnights, allowMissingColumns=True)
                   .withColumn("_v", F.last("_v", ignorenulls=True).over(by_time)).filter("_day IS NOT NULL"))
    during = starts.withColumn("_day", F.to_date("_at")).filter(F.col("_at") > F.col("_day").cast("timestamp"))
    found = at_midnight.select("_key", "_day", "_v").unionByName(during.select("_key", "_day", "_v"))
    return found.filter("_v IS NOT NULL").select("_key", "_day", "_v.*")


def as_of_join(df: DataFrame, dim: DataFrame, on: tuple[str, str], at: str, columns: Sequence[str], prefix: str,
               days: DataFrame | None = None) -> DataFrame:
    """J1 for keys with long histories, such as a currency's daily rates: a line meets only the
    versions of its own day instead of all versions of its key. ``days`` are the :func:`asked_days`
    of the lines (taken from ``df`` unless given). Versions of a key must not overlap. It suits few
    keys: their days are sent to every executor, so that lines stay where they are."""
    left, right = on
    days = asked_days(df, left, at) if days is None else days
    v = F.broadcast(versions_of_days(dim, right, columns, days, prefix))
    probe = whole_seconds(F.col(at))
    cond = ((df[left] == v["_key"]) & (F.to_date(probe) == v["_day"])
            & (v[prefix + START] <= probe) & (probe <= v[prefix + END]))
    return df.join(v, cond, "left").drop("_key", "_day")


def lookup_join(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], columns: Sequence[str],
                prefix: str, how: str = "left") -> DataFrame:
    """Equi join to an unversioned dimension."""
    wanted = list(dict.fromkeys([*[r for _, r in on], *columns]))
    d = prefixed(dim, prefix, wanted)
    cond = None
    for left, right in on:
        eq = df[left] == d[prefix + right]
        cond = eq if cond is None else cond & eq
    return df.join(d, cond, how)


def discount_match(lines: DataFrame, discounts: DataFrame, value: str, at: str, category: str, sub_category: str,
                   columns: Sequence[str], prefix: str = "d_", days: DataFrame | None = None) -> DataFrame:
    """Attach to each line the one promotion granting its discount (NULLs if none).

    A promotion version matches when it is valid at the sale time, its value equals the
    line's discount numerically, the sale day lies within its start and end dates, and its
    (category, sub-category) equals the product's or its category is 'Unknown' (wildcard).
    Among matches a specific promotion beats a wildcard, then the latest start, then the
    greatest key values.

    The promotions running on each asked (discount, day) are listed in that order first; a line
    joins its list and takes the first that fits, so lines are neither multiplied, sorted nor moved."""
    days = asked_days(lines, value, at) if days is None else days
    known = F.col("dscnt_ctgry") != F.lit("Unknown")
    rank = ["dscnt_start_date", "dscnt_ctgry", "dscnt_sub_ctgry", START, END]
    offer = F.struct(known.alias("_specific"), *rank, *[c for c in columns if c not in rank])
    running = (days.join(discounts, (F.col("_key") == F.col("dscnt_value"))
                         & F.col("_day").between(F.col("dscnt_start_date"), F.col("dscnt_end_date")))
               .groupBy("_key", "_day").agg(F.sort_array(F.collect_list(offer), asc=False).alias("_offers")))
    probe = whole_seconds(F.col(at))

    def fits(p: Column) -> Column:
        same = (p["dscnt_ctgry"] == F.col(category)) & (p["dscnt_sub_ctgry"] == F.col(sub_category))
        return (p[START] <= probe) & (probe <= p[END]) & (same | ~p["_specific"])

    listed = lines.join(F.broadcast(running), (lines[value] == running["_key"]) & (F.to_date(probe) == running["_day"]), "left")
    chosen = listed.withColumn("_offer", F.try_element_at(F.filter("_offers", fits), F.lit(1)))
    return chosen.select(*lines.columns, *[F.col("_offer")[c].alias(prefix + c) for c in columns])
