"""Small tables and files, written by hand. All funds, keys and names are made up for the tests."""

import io
import zipfile
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from fundlake.queries.snapshot import SCHEMAS
from fundlake.schemas import ATTRIBUTES, MEASURES

A = "11111111000111"
B = "22222222000122"
C = "33333333000133"


def day(number):
    """Day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(number)


def make_arrow_table(schema, rows):
    """Rows are dicts or tuples. Missing columns are null, and numbers become decimals as needed."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    decimals = {
        column.name for column in struct if isinstance(column.dataType, DecimalType)
    }
    named = (
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    )
    records = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimals
            if row.get(name) is not None
        }
        for row in named
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct)), struct


def make_df(schema, rows):
    return SparkSession.active().createDataFrame(*make_arrow_table(schema, rows))


def make_value_df(kind, values):
    """A table of one ``value`` column, in order."""
    return make_df(f"value {kind}", zip(values))


def make_report(fund, number, quote=1, flow=0, **others):
    values = {"cnpj_fundo": fund, "dt_comptc": day(number), "vl_quota": quote}
    return values | {"capt_liquida_dia": flow} | others


def facts(*reports):
    """A fact table, with ids in the order given."""
    numbered = ({"informe_id": number} | row for number, row in enumerate(reports, 1))
    return make_df(SCHEMAS["fact_informe_diario"], numbered)


def lake_daily(*reports):
    defaults = dict.fromkeys(MEASURES, 0) | {"file_name": "a.csv"}
    return make_df(SCHEMAS["lake_inf_diario"], (defaults | row for row in reports))


def fund(key, name="FUND", **others):
    return (
        dict.fromkeys(ATTRIBUTES, "x")
        | {"cnpj_fundo": key, "denom_social": name}
        | others
    )


def registry(*funds):
    return make_df(SCHEMAS["lake_cad_fi"], funds)


def make_fund_versions(*funds):
    """A fund dimension, with ids in the order given. Versions are current unless stated."""
    defaults = {"valid_from": day(0), "is_current": True}
    numbered = (
        defaults | {"fund_sk": number} | row for number, row in enumerate(funds, 1)
    )
    return make_df(SCHEMAS["dim_fund"], numbered)


def raw_daily(*records, first_id=1):
    """Raw rows from tuples of key, date, quote and, optionally, file name."""
    names = ("cnpj_fundo", "dt_comptc", "vl_quota", "file_name")
    rows = (
        {"row_id": number, "file_name": "a.csv"} | dict(zip(names, record))
        for number, record in enumerate(records, first_id)
    )
    return make_df(SCHEMAS["inf_diario_raw"], rows)


def make_price_series(key, returns, first_day=1):
    """Daily reports whose quotes have the given returns."""
    quotes = [100.0]
    for change in returns:
        quotes.append(quotes[-1] * (1 + change))
    return [
        make_report(key, at, f"{quote:.6f}")
        for at, quote in enumerate(quotes, first_day)
    ]


def make_text_file(*lines, end="\n"):
    return end.join(lines).encode("latin-1")


def make_zip(*members, method=zipfile.ZIP_STORED):
    """A ZIP archive of ``(name, bytes)`` pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(path, contents):
    """Write ``{name: bytes}`` into a folder and return its path as text."""
    path.mkdir(exist_ok=True)
    for name, content in contents.items():
        (path / name).write_bytes(content)
    return str(path)


def stop(*_, **__):
    """Put in place of a method, this makes a job die there."""
    raise InterruptedError("the job was stopped")
