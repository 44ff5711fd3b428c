"""The retail feeds' declared specs: columns in file order, clean-layer types and rules."""

from __future__ import annotations

from tillhouse.functions import patterns as P
from tillhouse.spec import DATE, DECIMAL, KEEP, LONG, STRING, TIMESTAMP, UPPER, Col, TableSpec

CUSTOMERS = TableSpec(
    name="customers",
    feed="customer_feed",
    columns=(
        Col("cstmr_id", description="Customer ID", key=True, required=True, case=KEEP),
        Col("cstmr_name", description="Name", default="Unknown"),
        Col("cstmr_eml", description="Email", default="unknown@unknown.com", pattern=P.EMAIL,
            format="email"),
        Col("cstmr_tel", description="Telephone", required=True, default="0000000000", pattern=P.PHONE),
        Col("cstmr_city", description="City", default="Unknown"),
        Col("cstmr_cntry", description="Country", default="Unknown"),
        Col("cstmr_gender", description="Gender", default="U", case=UPPER,
            allowed=("F", "M", "O", "U", "D")),
        Col("cstmr_brthdy", DATE, description="Date of Birth", default="1900-01-01", pattern=P.DATE,
            format="date inverse"),
        Col("cstmr_job_title", description="Job Title", default="Unknown"),
    ),
    natural_key=("cstmr_id",),
    surrogate="cstmr_surr_key",
)

# Landing tolerates some dirt in contact columns: the share of bad values must stay under
# these percentages instead of being zero.
INVALID_PERCENT_LIMITS = {"cstmr_eml": 30.0, "cstmr_tel": 10.0}

PRODUCTS = TableSpec(
    name="products",
    feed="product_feed",
    columns=(
        Col("prd_id", description="Product ID", key=True, required=True, case=KEEP),
        Col("prd_ctgry", description="Category", required=True, default="Unknown"),
        Col("prd_sub_ctgry", description="Sub Category", required=True, default="Unknown"),
        Col("prd_desc_pt", description="Description PT", default="Unknown"),
        Col("prd_desc_de", description="Description DE", default="Unknown"),
        Col("prd_desc_fr", description="Description FR", default="Unknown"),
        Col("prd_desc_es", description="Description ES", default="Unknown"),
        Col("prd_desc_en", description="Description EN", default="Unknown"),
        Col("prd_desc_zh", description="Description ZH", default="Unknown"),
        Col("prd_color", description="Color", default="Unknown", case=UPPER),
        Col("prd_sizes", description="Sizes", default="Unknown", case=UPPER),
        Col("prd_cost", DECIMAL, description="Production Cost", required=True, default="0.0",
            format="positive decimal point"),
    ),
    natural_key=("prd_id",),
    surrogate="prd_surr_key",
)

STORES = TableSpec(
    name="stores",
    feed="store_feed",
    columns=(
        Col("str_id", description="Store ID", key=True, required=True, case=KEEP),
        Col("str_cntry", description="Country", default="Unknown"),
        Col("str_city", description="City", default="Unknown"),
        Col("str_name", description="Store Name", default="Unknown"),
        Col("str_emply_num", LONG, description="Number of Employees", default="0",
            format="positive integer"),
        Col("str_zip_cd", description="ZIP Code", case=KEEP),
        Col("str_lat", DECIMAL, description="Latitude", required=True, format="decimal point"),
        Col("str_lon", DECIMAL, description="Longitude", required=True, format="decimal point"),
    ),
    natural_key=("str_id",),
    surrogate="str_surr_key",
)

EMPLOYEES = TableSpec(
    name="employees",
    feed="employee_feed",
    columns=(
        Col("emply_id", description="Employee ID", key=True, required=True, case=KEEP),
        Col("emply_str_id", description="Store ID", case=KEEP),
        Col("emply_name", description="Name", default="Unknown"),
        Col("emply_pstn", description="Position", default="Unknown"),
    ),
    natural_key=("emply_id",),
    history="scd1",
    surrogate="emply_surr_key",
    dropped=("emply_str_id",),
)

DISCOUNTS = TableSpec(
    name="discounts",
    feed="promo_feed",
    columns=(
        Col("dscnt_start_date", DATE, description="Start Date", required=True, default="1900-01-01",
            pattern=P.DATE, format="date inverse"),
        Col("dscnt_end_date", DATE, description="End Date", default="2099-12-31", pattern=P.DATE,
            format="date inverse"),
        Col("dscnt_value", DECIMAL, description="Discount", required=True, default="0.0",
            pattern=P.FRACTION),
        Col("dscnt_desc", description="Description", default="Unknown"),
        Col("dscnt_ctgry", description="Category", default="Unknown"),
        Col("dscnt_sub_ctgry", description="Sub Category", default="Unknown"),
    ),
    natural_key=("dscnt_start_date", "dscnt_ctgry", "dscnt_sub_ctgry"),
    surrogate="dscnt_surr_key",
)

TRANSACTIONS = TableSpec(
    name="transactions",
    feed="pos_lines",
    columns=(
        Col("trn_invc_id", description="Invoice ID", key=True, required=True, case=UPPER),
        Col("trn_line", LONG, description="Line", key=True, required=True),
        Col("trn_cstmr_id", description="Customer ID", required=True, case=KEEP),
        Col("trn_prd_id", description="Product ID", required=True, case=KEEP),
        Col("trn_sz", description="Size", case=UPPER),
        Col("trn_cl", description="Color", case=UPPER),
        Col("trn_unit_prc", DECIMAL, description="Unit Price", format="positive decimal point"),
        Col("trn_qty", LONG, description="Quantity", required=True, format="positive integer"),
        Col("trn_date", TIMESTAMP, description="Date", required=True, pattern=P.TIMESTAMP),
        Col("trn_dscnt", DECIMAL, description="Discount", required=True, pattern=P.FRACTION),
        Col("trn_line_ttl", DECIMAL, description="Line Total", format="decimal point"),
        Col("trn_str_id", description="Store ID", required=True, case=KEEP),
        Col("trn_emply_id", description="Employee ID", required=True, case=KEEP),
        Col("trn_crncy", description="Currency", case=UPPER),
        Col("trn_crncy_sbl", description="Currency Symbol", case=UPPER),
        Col("trn_sku", description="SKU", case=UPPER),
        Col("trn_type", description="Transaction Type"),
        Col("trn_pymnt_mthd", description="Payment Method"),
        Col("trn_invc_ttl", DECIMAL, description="Invoice Total", format="decimal point"),
    ),
    natural_key=("trn_invc_id", "trn_line"),
    history="fact",
)

# Columns that must be present when a point-of-sale file lands; unit price and currency
# are required there but not in the clean layer.
TRANSACTIONS_LANDING_REQUIRED = (
    "trn_invc_id", "trn_line", "trn_cstmr_id", "trn_prd_id", "trn_unit_prc", "trn_qty",
    "trn_date", "trn_dscnt", "trn_str_id", "trn_emply_id", "trn_crncy",
)

CURRENCY = TableSpec(
    name="currency",
    feed="currency",
    columns=(
        Col("crncy_cd", description="Currency Code", key=True, required=True, case=UPPER,
            pattern=P.CODE),
        Col("crncy_name", description="Currency Name", default="Unknown"),
        Col("crncy_sbl", description="Currency Symbol", default="Unknown", case=UPPER),
        Col("crncy_rt_usd", DECIMAL, description="Rate to USD", required=True, default="1.0",
            format="positive decimal point"),
        Col("crncy_base", description="Base Currency", required=True, default="USD", case=UPPER,
            pattern=P.CODE),
    ),
    natural_key=("crncy_cd",),
    surrogate="crncy_surr_key",
)

WEATHER = TableSpec(
    name="weather",
    feed="weather",
    columns=(
        Col("wthr_date", DATE, description="Weather Date", key=True, required=True, pattern=P.DATE,
            format="date inverse"),
        Col("wthr_city", description="City", default="Unknown"),
        Col("wthr_cntry", description="Country", default="Unknown"),
        Col("wthr_lat", DECIMAL, description="Latitude", key=True, required=True, format="decimal point"),
        Col("wthr_lon", DECIMAL, description="Longitude", key=True, required=True, format="decimal point"),
        Col("wthr_tmp_avg", DECIMAL, description="Temperature Average", format="decimal point"),
        Col("wthr_prcp", DECIMAL, description="Precipitation", format="positive decimal point"),
        Col("wthr_rain", DECIMAL, description="Rain", format="positive decimal point"),
        Col("wthr_shwrs", DECIMAL, description="Showers", format="positive decimal point"),
        Col("wthr_snwf", DECIMAL, description="Snowfall", format="positive decimal point"),
    ),
    natural_key=("wthr_date", "wthr_lat", "wthr_lon"),
    history="scd1",
    surrogate="wthr_surr_key",
)

# Inclusive bounds of the daily mean temperature.
TEMPERATURE_RANGE = (-100, 100)

LOCATIONS = TableSpec(
    name="locations",
    feed="locations",
    columns=(
        Col("lct_raw_city", description="Raw City", key=True, required=True, case=KEEP),
        Col("lct_raw_cntry", description="Raw Country", key=True, required=True, case=KEEP),
        Col("lct_tr_city", description="Translated City", required=True, case=KEEP),
        Col("lct_tr_cntry", description="Translated Country", required=True, case=KEEP),
    ),
    natural_key=("lct_raw_city", "lct_raw_cntry"),
    history="scd1",
    surrogate="lct_surr_key",
)

DIMENSION_FEEDS = {s.feed: s for s in (CUSTOMERS, PRODUCTS, STORES, EMPLOYEES, DISCOUNTS, TRANSACTIONS)}

__all__ = [
    "CUSTOMERS", "PRODUCTS", "STORES", "EMPLOYEES", "DISCOUNTS", "TRANSACTIONS", "CURRENCY",
    "WEATHER", "LOCATIONS", "STRING", "INVALID_PERCENT_LIMITS", "TEMPERATURE_RANGE",
    "TRANSACTIONS_LANDING_REQUIRED", "DIMENSION_FEEDS",
]
