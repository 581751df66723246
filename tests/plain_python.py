"""Row-by-row Python reference implementations of the file jobs, used to verify the Spark jobs."""

import csv
import io
import re
import zipfile
from collections import namedtuple
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fnmatch import fnmatchcase

from fundlake.functions.text import NULL_TOKENS
from fundlake.schemas import ATTRIBUTES, REPORTED_MEASURES, NOT_INFORMED

Delivery = namedtuple("Delivery", "landed_at source name content")
DECIMAL_CONTEXT = Context(prec=60, rounding=ROUND_HALF_UP)
KEY_NAMES = ("cnpj_fundo", "cnpj_fundo_classe", "cnpj_fundo_excl")


def unpack(landed_files):
    """Extract ZIPs and return the deliveries, oldest first, and the names of corrupt archives."""
    deliveries, corrupt_archives = [], []
    for source, landed_at, content in landed_files:
        members = {source: content}
        if source.endswith(".zip"):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                members = {
                    entry.filename: archive.read(entry) for entry in archive.infolist()
                }
            except zipfile.BadZipFile:
                corrupt_archives.append(source)
                continue
        deliveries += [
            Delivery(landed_at, source, *member) for member in members.items()
        ]
    return sorted(deliveries), corrupt_archives


def get_latest_deliveries(deliveries, pattern="*"):
    """Return the latest delivery for each raw file name matching ``pattern``, sorted by name."""
    latest_by_name = {
        delivery.name: delivery
        for delivery in deliveries
        if fnmatchcase(delivery.name, pattern)
    }
    return dict(sorted(latest_by_name.items()))


def split(content):
    """Parse CSV bytes into a lowercase header and a list of data rows."""
    text = content.removeprefix(b"\xef\xbb\xbf").decode("latin-1")
    rows = [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row
    ]
    return [name.strip().lower() for name in rows[0]] if rows else [], rows[1:]


def records(content):
    """Yield each CSV record as a dict keyed by column name, with the fund key as ``cnpj_fundo``."""
    header, rows = split(content)
    key_column = next((name for name in KEY_NAMES if name in header), None)
    for fields in rows:
        values = [None if value in NULL_TOKENS else value for value in fields]
        record = dict.fromkeys(header) | dict(zip(header, values))
        yield record | {"cnpj_fundo": record.get(key_column)}


def clean_key(text):
    digits = re.sub("[^0-9]", "", text or "")
    return digits.zfill(14) if len(digits) <= 14 and digits.strip("0") else None


def clean_date(text):
    try:
        return date(
            *map(int, re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", text or "").groups())
        )
    except (AttributeError, ValueError):
        return None


def round_half_up(number, scale):
    return DECIMAL_CONTEXT.quantize(Decimal(number), Decimal(1).scaleb(-scale))


def clean_number(text):
    text = (text or "").replace(",", ".").strip(" ")
    numeric_match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
    return (
        round_half_up(text, 12)
        if numeric_match and abs(Decimal(text)) < 10**18
        else Decimal(0)
    )


def clean_registry(deliveries):
    funds = {}
    for delivery in get_latest_deliveries(deliveries, "cad_fi*.csv").values():
        for record in records(delivery.content):
            if "tp_fundo" in record and record.get("classe") in (
                None,
                "ND",
                "NONE",
                NOT_INFORMED,
            ):
                record["classe"] = record["tp_fundo"]
            defaults = {
                "sg_uf": "ND",
                "municipio": NOT_INFORMED,
                "classe": NOT_INFORMED,
            }
            values = defaults | {
                name: value or NOT_INFORMED for name, value in record.items()
            }
            if key := clean_key(record["cnpj_fundo"]):
                funds.setdefault(key, (key, *map(values.get, ATTRIBUTES)))
    return list(funds.values())


def clean_daily(deliveries):
    reports = {}
    for file_name, delivery in get_latest_deliveries(
        deliveries, "inf_diario_fi_*.csv"
    ).items():
        for record in records(delivery.content):
            key = clean_key(record["cnpj_fundo"])
            report_date = clean_date(record["dt_comptc"])
            measures = {
                measure: clean_number(record.get(measure))
                for measure in REPORTED_MEASURES
            }
            net_flow = DECIMAL_CONTEXT.subtract(
                measures["captc_dia"], measures["resg_dia"]
            )
            if key and report_date:
                reports.setdefault(
                    (key, report_date, file_name),
                    (key, report_date, *measures.values(), net_flow, file_name),
                )
    return list(reports.values())
