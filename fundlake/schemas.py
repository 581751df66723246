"""Column names, data types and warehouse table constraints for the fund data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from fundlake.operators.constraints import TableSpec

FUND = "cnpj_fundo"
REPORT_DATE = "dt_comptc"
REPORT_ID = "informe_id"
VERSION_ID = "fund_sk"
FILE_NAME = "file_name"
ROW_ID = "row_id"
EXTRACT_DATE = "extract_date"

FUND_NAME = "denom_social"
FUND_CLASS = "classe"
FUND_TYPE = "tp_fundo"
AUDIENCE = "publico_alvo"
ADMINISTRATOR = "admin"
MANAGER = "gestor"
STATE = "sg_uf"
CITY = "municipio"
ATTRIBUTES = (
    FUND_NAME,
    FUND_CLASS,
    FUND_TYPE,
    AUDIENCE,
    ADMINISTRATOR,
    MANAGER,
    STATE,
    CITY,
)

PORTFOLIO_VALUE = "vl_total"
SHARE_PRICE = "vl_quota"
NET_ASSETS = "vl_patrim_liq"
INFLOW = "captc_dia"
REDEMPTIONS = "resg_dia"
SHAREHOLDER_COUNT = "nr_cotst"
NET_FLOW = "capt_liquida_dia"
REPORTED_MEASURES = (
    PORTFOLIO_VALUE,
    SHARE_PRICE,
    NET_ASSETS,
    INFLOW,
    REDEMPTIONS,
    SHAREHOLDER_COUNT,
)
MEASURES = (*REPORTED_MEASURES, NET_FLOW)

# Sentinels for missing values in the filings: the full text and a two-letter form for states.
NOT_INFORMED = "NÃO INFORMADO"
UNKNOWN_STATE = "ND"

MONEY = DecimalType(18, 2)
PRICE = DecimalType(18, 6)
MONEY_TOTAL = DecimalType(28, 2)

DIM_FUND = TableSpec(
    name="dim_fund",
    schema=StructType(
        [
            StructField(VERSION_ID, LongType(), nullable=False),
            StructField(FUND, StringType(), nullable=False),
            *(
                StructField(name, StringType(), nullable=name != FUND_NAME)
                for name in ATTRIBUTES
            ),
            StructField("valid_from", DateType(), nullable=False),
            StructField("valid_to", DateType()),
            StructField("is_current", BooleanType(), nullable=False),
        ]
    ),
    primary_key=VERSION_ID,
    business_key=FUND,
    # Maximum lengths of the warehouse columns, in characters.
    max_lengths={
        FUND: 14,
        FUND_NAME: 255,
        FUND_CLASS: 100,
        FUND_TYPE: 50,
        AUDIENCE: 100,
        ADMINISTRATOR: 255,
        MANAGER: 255,
        STATE: 2,
        CITY: 150,
    },
    defaults={"valid_from": "CURRENT_DATE", "is_current": "TRUE"},
)

DIM_DATE = TableSpec(
    name="dim_date",
    schema=StructType(
        [
            StructField("date_id", LongType(), nullable=False),
            StructField("full_date", DateType(), nullable=False),
            StructField("day", IntegerType(), nullable=False),
            StructField("month", IntegerType(), nullable=False),
            StructField("month_name", StringType(), nullable=False),
            StructField("quarter", IntegerType(), nullable=False),
            StructField("year", IntegerType(), nullable=False),
        ]
    ),
    primary_key="date_id",
    business_key="full_date",
    max_lengths={"month_name": 20},
    unique=("full_date",),
)

FACT = TableSpec(
    name="fact_informe_diario",
    schema=StructType(
        [
            StructField(REPORT_ID, LongType(), nullable=False),
            StructField(FUND, StringType(), nullable=False),
            StructField(REPORT_DATE, DateType(), nullable=False),
            StructField(PORTFOLIO_VALUE, MONEY),
            StructField(SHARE_PRICE, PRICE),
            StructField(NET_ASSETS, MONEY),
            StructField(INFLOW, MONEY),
            StructField(REDEMPTIONS, MONEY),
            StructField(SHAREHOLDER_COUNT, IntegerType()),
            StructField(NET_FLOW, MONEY),
        ]
    ),
    primary_key=REPORT_ID,
    business_key=FUND,
    max_lengths={FUND: 14},
    indexed=(FUND, REPORT_DATE),
)

STAR_SCHEMA = (DIM_FUND, DIM_DATE, FACT)
