"""Point-of-sale validation: imputation, variant checks, the nine validity flags and the
accepted/rejected split.

Money arithmetic is exact decimal arithmetic. Spark keeps 38 digits of a product and drops
decimals beyond, so inputs and partial products are held at widths that fit: nine decimals for
prices and discounts, six for rates, ten digits for quantities. A value too large for its width
makes the amount NULL, and with it the line invalid, instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE = "decimal(19,9)"
RATE = "decimal(13,6)"
FRACTION = "decimal(10,9)"
QTY = "decimal(10,0)"
TOTAL = "decimal(24,9)"
OUT = "decimal(38,9)"
TOLERANCE = "0.1"

FLAGS = ("is_valid_cstmr_id", "is_valid_prd_id", "is_valid_dscnt_id", "is_valid_line_ttl", "is_valid_str_id",
         "is_valid_emply_id", "is_valid_crncy", "is_valid_trn_type", "is_valid_invc_ttl")
# The narrower rejection scope: only these flags send a line to quarantine.
EXPLICIT_SCOPE = ("is_valid_cstmr_id", "is_valid_prd_id", "is_valid_dscnt_id", "is_valid_line_ttl",
                  "is_valid_str_id", "is_valid_emply_id")


def is_sale_invoice(invoice: Column) -> Column:
    return F.coalesce(invoice.startswith("INV"), F.lit(False))


def expected_line_total(price: Column, discount: Column, qty: Column, invoice: Column) -> Column:
    """Price x (1 - discount) x quantity, negated unless the invoice starts with 'INV'."""
    one_minus = (F.lit(1) - discount.try_cast(FRACTION)).try_cast(FRACTION)
    amount = (price.try_cast(PRICE) * one_minus).try_cast("decimal(27,18)") * qty.try_cast(QTY)
    return F.when(is_sale_invoice(invoice), amount).otherwise(-amount).cast(OUT)


def imputed_type(trn_type: Column, invoice: Column) -> Column:
    """A missing type is 'Sale' for 'INV' invoices, otherwise 'Return'."""
    return F.coalesce(trn_type, F.when(is_sale_invoice(invoice), F.lit("Sale")).otherwise(F.lit("Return")))


def within(a: Column, b: Column) -> Column:
    return F.coalesce(F.abs(a - b) <= F.lit(TOLERANCE).cast("decimal(2,1)"), F.lit(False))


def check_variant(value: Column, offered: Column) -> Column:
    """Keep a size or colour offered by the product version (split on '|' exactly),
    else 'Unknown'; NULL, empty and product-less values give 'Unknown'."""
    parts = F.split(offered, r"\|")
    ok = value.isNotNull() & (value != "") & offered.isNotNull() & F.coalesce(F.array_contains(parts, value), F.lit(False))
    return F.when(ok, value).otherwise(F.lit("Unknown"))


def all_flags(df_flags=FLAGS) -> Column:
    cond = F.lit(True)
    for f in df_flags:
        cond = cond & F.col(f)
    return cond


def accepted_rows(df: DataFrame) -> DataFrame:
    """P10: lines whose nine flags are all true."""
    return df.filter(all_flags())


def rejected_rows(df: DataFrame, scope: str = "all") -> DataFrame:
    """Lines with a false flag; ``scope='explicit'`` tests only six of the flags."""
    flags = FLAGS if scope == "all" else EXPLICIT_SCOPE
    return df.filter(~all_flags(flags))
