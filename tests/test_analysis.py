"""Analysis queries against plain Python over small made-up sales."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from tillhouse.plans.warehouse import TRN_COLUMNS, clean_transactions

FACT = ("trn_id string, trn_date timestamp, date date, l_trn_date timestamp, trn_type string, trn_prd_id string, c_cstmr_id string, "
        "s_str_id string, str_tr_cntry string, m_trn_sale_qty bigint, m_trn_ext_sale_dol decimal(38,9), "
        "m_trn_ext_grs_prft_dol decimal(38,9), wthr_tmp_avg decimal(38,9), wthr_prcp decimal(38,9)")
NAMES = [c.split()[0] for c in FACT.split(", ")]


def net(r, amount="m_trn_ext_sale_dol"):
    return (r[amount] or 0) * (1 if r["trn_type"] == "Sale" else -1)


def months(day):
    return day.year * 12 + day.month - 1


def test_invoice_lines_are_the_same_with_fewer_columns(spark):
    """Made-up lines that often share invoice, line, date and file, some values missing."""
    draw = random.Random(8)
    fixed = {"trn_invc_id": ["INV1", "INV2", None], "trn_line": ["1", "2"], "trn_date": ["2023-01-01 10:00:00", "2023-01-02 10:00:00", None]}
    rows = [(*[draw.choice(fixed.get(c, ["1", "2", "3", None])) for c in TRN_COLUMNS], f"transactions_2023010{draw.choice([1, 2])}T230000.csv")
            for _ in range(150)]
    pos = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*TRN_COLUMNS, "src_file"]))
    whole = clean_transactions(pos)
    for columns in (["trn_invc_id", "trn_prd_id"], ["trn_cstmr_id", "trn_date"], ["trn_date"], ["trn_qty", "trn_line"]):
        expected = sorted(map(tuple, whole.select(*columns, "batch_load_ts").collect()), key=str)
        assert sorted(map(tuple, clean_transactions(pos, columns).collect()), key=str) == expected
