"""Data-quality checks derived from table specs.

Every check is an aggregate expression plus a pass rule. All checks of a table (or of
each file of a feed) are evaluated in a single ``agg`` — one scan, one partial-aggregated
shuffle on the grouping columns — and unpivoted to report rows
``(by..., check, column, value, passed)``. Validity checks skip NULL and empty values and
test values as given; percentages are of all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.patterns import FORMATS
from tillhouse.functions.text import blank
from tillhouse.operators.cleanse import whole_match
from tillhouse.spec import TableSpec


@dataclass(frozen=True)
class Check:
    check: str
    column: str | None
    value: Column
    passed: Callable[[Column], Column]


def _zero(v: Column) -> Column:
    return v == 0


def missing_count(c: str) -> Column:
    return F.count_if(blank(F.col(c).cast("string")))


def mismatch_count(c: str, pattern: str) -> Column:
    v = F.col(c)
    return F.count_if(~blank(v) & ~whole_match(v, pattern))


def outside_count(c: str, values: Sequence[str]) -> Column:
    v = F.col(c)
    return F.count_if(~blank(v) & ~v.isin(*values))


def invalid_percent(c: str, pattern: str) -> Column:
    return F.try_divide(F.lit(100.0) * mismatch_count(c, pattern), F.count(F.lit(1)).cast("double"))


def check_row_count_check() -> Check:
    return Check("row_count", None, F.count(F.lit(1)), lambda v: v > 0)


def check_missing_check(c: str) -> Check:
    return Check("missing_count", c, missing_count(c), _zero)


def check_pattern_check(c: str, pattern: str) -> Check:
    return Check("invalid_count_pattern", c, mismatch_count(c, pattern), _zero)


def check_format_check(c: str, fmt: str) -> Check:
    return Check(f"invalid_count_format:{fmt}", c, mismatch_count(c, FORMATS[fmt]), _zero)


def check_allowed_check(c: str, values: Sequence[str]) -> Check:
    return Check("invalid_count_values", c, outside_count(c, values), _zero)


def check_invalid_percent_check(c: str, pattern: str, limit: float) -> Check:
    return Check("invalid_percent", c, invalid_percent(c, pattern), lambda v: F.coalesce(v < limit, F.lit(True)))


def check_range_checks(c: str, lo, hi) -> list[Check]:
    return [Check("min", c, F.min(c), lambda v: F.coalesce(v >= lo, F.lit(True))),
            Check("max", c, F.max(c), lambda v: F.coalesce(v <= hi, F.lit(True)))]


def check_failed_rows_check(name: str, predicate: Column) -> Check:
    return Check(f"failed_rows:{name}", None, F.count_if(predicate), _zero)


def landing_checks(spec: TableSpec, required: Iterable[str] | None = None,
                   tolerances: dict[str, float] | None = None, row_count: bool = False) -> list[Check]:
    """Checks of a landed (all-string) feed: required values present, declared patterns,
    named formats and allowed values match; tolerated columns use an invalid percentage."""
    tolerances = tolerances or {}
    required = list(required) if required is not None else spec.required
    checks: list[Check] = [check_row_count_check()] if row_count else []
    checks += [check_missing_check(c) for c in required]
    for col in spec.columns:
        if col.name in tolerances:
            pattern = col.pattern or FORMATS[col.format]
            checks.append(check_invalid_percent_check(col.name, pattern, tolerances[col.name]))
            continue
        if col.pattern:
            checks.append(check_pattern_check(col.name, col.pattern))
        if col.format:
            checks.append(check_format_check(col.name, col.format))
        if col.allowed:
            checks.append(check_allowed_check(col.name, col.allowed))
    return checks


def offending_values(feed: DataFrame, spec: TableSpec, required: Iterable[str] | None = None,
                     tolerances: dict[str, float] | None = None, extra: Sequence[tuple[str, str, Column]] = ()) -> DataFrame:
    """The values behind failed ``landing_checks``: (src_file, column, rule, value, row_count), with rule
    'missing' or 'invalid'. Values of a tolerated column count only where their share fails the file.
    ``extra`` names further (column, rule, predicate) to list the column's value for."""
    tolerances = tolerances or {}
    found = [(c, "missing", blank(F.col(c))) for c in (required if required is not None else spec.required)]
    for col in spec.columns:
        v = F.col(col.name)
        breaks = [~whole_match(v, p) for p in (col.pattern, FORMATS.get(col.format)) if p] + ([~v.isin(*col.allowed)] if col.allowed else [])
        if breaks:
            counts = F.col(f"_bad_{col.name}") if col.name in tolerances else F.lit(True)
            found.append((col.name, "invalid", ~blank(v) & reduce(Column.__or__, breaks) & counts))
    if tolerances:
        by_name = {chk.column: chk for chk in landing_checks(spec, required=(), tolerances=tolerances) if chk.column in tolerances}
        shares = feed.groupBy("src_file").agg(*[(~chk.passed(chk.value)).alias(f"_bad_{c}") for c, chk in by_name.items()])
        feed = feed.join(shares, "src_file")
    entries = [F.when(broken, F.struct(F.lit(c).alias("column"), F.lit(rule).alias("rule"),
                                       (F.lit(None) if rule == "missing" else F.col(c)).cast("string").alias("value")))
               for c, rule, broken in [*found, *extra]]
    return (feed.select("src_file", F.explode(F.array_compact(F.array(*entries))).alias("e"))
            .groupBy("src_file", "e.column", "e.rule", "e.value").agg(F.count(F.lit(1)).alias("row_count")))


def typed_layer_checks(spec: TableSpec, present: Sequence[str], range_checks: dict | None = None) -> list[Check]:
    """Checks of a typed layer (clean or star): the table is not empty and required columns
    are present; declared ranges hold. Patterns and formats apply to landing only."""
    checks: list[Check] = [check_row_count_check()]
    checks += [Check("missing_count", c, F.count_if(F.col(c).isNull()), _zero) for c in spec.required if c in present]
    for c, (lo, hi) in (range_checks or {}).items():
        if c in present:
            checks += check_range_checks(c, lo, hi)
    return checks


def unique_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """D4 as report rows: how many key values repeat."""
    u = check_unique(df, keys)
    return u.select(F.lit("duplicate_count").alias("check"), F.lit(",".join(keys)).alias("column"),
                    F.col("value").cast("double").alias("value"), "passed")


def evaluate(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``checks`` in one aggregate; one output row per (group, check)."""
    by = list(by)
    aggs = [chk.value.alias(f"_v{i}") for i, chk in enumerate(checks)]
    agg = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(chk.check).alias("check"), F.lit(chk.column).cast("string").alias("column"),
                 F.col(f"_v{i}").cast("double").alias("value"),
                 F.coalesce(chk.passed(F.col(f"_v{i}")), F.lit(False)).alias("passed"))
        for i, chk in enumerate(checks)
    ])
    return agg.select(*by, F.explode(rows).alias("r")).select(*by, "r.check", "r.column", "r.value", "r.passed")


def prepared_gate(checks: Sequence[Check], by: Sequence[str], **more: Column) -> Callable[[DataFrame], DataFrame]:
    """Gate view of the checks: failed check count and pass flag per group, in one aggregate,
    beside any ``more`` aggregates of the group. The expressions are built once, for all tables
    that the returned function is called with."""
    values = [chk.value.alias(f"_v{i}") for i, chk in enumerate(checks)] + [v.alias(k) for k, v in more.items()]
    failed = F.lit(0).cast("bigint")
    for i, chk in enumerate(checks):
        failed = failed + F.when(chk.passed(F.col(f"_v{i}")), 0).otherwise(1)
    outcome = [*by, failed.alias("failed_checks"), (failed == 0).alias("passed"), *more]
    return lambda df: df.groupBy(*by).agg(*values).select(*outcome)


def check_schema(df: DataFrame, spec: TableSpec, extra: dict[str, str] | None = None) -> dict:
    """Declared columns present as strings in declared order, plus the ``extra``
    columns with their types, and nothing else. Evaluated on the schema, no data read."""
    extra = extra if extra is not None else {"src_file": "string", "arrived_at": "timestamp"}
    fields = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    expected = [(c, "string") for c in spec.names] + list(extra.items())
    declared = fields[:len(spec.names)] == [(c, "string") for c in spec.names]
    extras_ok = all((n, t) in fields for n, t in extra.items())
    return {"table": spec.feed, "expected": len(expected), "actual": len(fields),
            "passed": bool(declared and extras_ok and len(fields) == len(expected))}


def check_unique(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Number of distinct keys occurring in more than one row (NULL parts group together)."""
    by = list(by)
    counts = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n"))
    agg = counts.groupBy(*by).agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("value")) if by else \
        counts.agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("value"))
    return agg.withColumn("passed", F.col("value") == 0)


def quality_gate(report: DataFrame) -> DataFrame:
    """Raise when any check of a (small) report failed; otherwise return the report.

    The report has one row per check, so collecting it is bounded by the number of checks.
    """
    failed = [r.asDict() for r in report.filter(~F.col("passed")).collect()]
    if failed:
        raise QualityGateError(failed)
    return report


class QualityGateError(RuntimeError):
    def __init__(self, failed: list[dict]):
        super().__init__(f"{len(failed)} quality check(s) failed: {failed[:5]}")
        self.failed = failed
