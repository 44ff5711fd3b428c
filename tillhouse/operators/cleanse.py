"""Rule-driven cleansing of raw string feeds into typed columns.

Each declared column is trimmed of all Unicode white space. If the column declares a
default, a trimmed value that is NULL, empty or fails the declared pattern becomes the
default verbatim (the pattern is tested before case folding). Other values are parsed by
type, failures giving NULL, or case-folded for strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.patterns import FORMATS
from tillhouse.functions.text import title_case, trim_all
from tillhouse.spec import DATE, DECIMAL, LONG, STRING, TIMESTAMP, TITLE, UPPER, Col, TableSpec

_INTEGER = r"^[+-]?\d+$"


def whole_match(c: Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern``; ``$`` may not stop before a final newline."""
    return c.rlike("(?:" + pattern + r")\z")


def parse_typed(base: Column, type_: str, case: str = TITLE) -> Column:
    """Parse a trimmed string to its declared type; unparseable values give NULL."""
    if type_ == LONG:
        return F.when(base.rlike(_INTEGER), base.try_cast("bigint"))
    if type_ == DECIMAL:
        return base.try_cast(DECIMAL)
    if type_ == DATE:
        return F.try_to_date(base, "yyyy-MM-dd")
    if type_ == TIMESTAMP:
        return F.try_to_timestamp(base, F.lit("yyyy-MM-dd HH:mm:ss"))
    if case == UPPER:
        return F.upper(base)
    if case == TITLE:
        return title_case(base)
    return base


def cleanse_column(raw: Column, col: Col, apply_defaults: bool = True) -> Column:
    base = trim_all(raw)
    typed = parse_typed(base, col.type, col.case)
    if apply_defaults and col.type == LONG and col.format:
        typed = F.when(whole_match(base, FORMATS[col.format]), typed)
    if apply_defaults and col.default is not None:
        bad = base.isNull() | (base == F.lit(""))
        if col.pattern:
            bad = bad | ~whole_match(base, col.pattern)
        default = F.lit(col.default)
        if col.type != STRING:
            default = default.cast(col.type)
        typed = F.when(bad, default).otherwise(typed)
    return typed


def cleanse(df: DataFrame, spec: TableSpec, apply_defaults: bool = True) -> DataFrame:
    """Replace each declared column of ``df`` by its cleansed value; other columns pass through."""
    exprs = {c.name: cleanse_column(F.col(c.name), c, apply_defaults) for c in spec.columns
             if c.name in df.columns}
    return df.withColumns(exprs)


def cast_transactions(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Point-of-sale casting: trim, fold case only where declared, parse; no defaults."""
    return cleanse(df, spec, apply_defaults=False)


def store_size(staff: Column) -> Column:
    """Derived store size: under 10 staff Small, under 20 Medium, otherwise (NULL too) Large."""
    return (F.when(staff < 10, F.lit("Small"))
            .when(staff < 20, F.lit("Medium"))
            .otherwise(F.lit("Large")))
