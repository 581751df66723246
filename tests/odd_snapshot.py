"""Generate a small snapshot of edge-case rows. All data is synthetic and deliberately dirty.

It has nulls in every nullable column, duplicates, ties, extreme values, near-identical strings and
one hot key: a fund with a third of the fact rows and of the dimension versions.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from fundlake.queries.snapshot import SCHEMAS
from fundlake.schemas import ATTRIBUTES, REPORTED_MEASURES, MEASURES, NOT_INFORMED
from tests.builders import make_arrow_table, day

KEYS = [f"{number:014d}" for number in range(191, 205)] + [
    "",
    " 0000000000191",
    "abc",
    "ABC",
]
HOT_KEY = KEYS[0]
TEXTS = ["a", "A", "a ", "", "É", "Ａ", "\U0001f4c8", "ND", NOT_INFORMED]
RAW_KEYS = [
    *KEYS,
    "191",
    "00.000.000/0001-92",
    None,
    "1.#IND",
    "0" * 14,
    "1" * 15,
    "١٩١",
]
RAW_TEXTS = [*TEXTS, None, "NA", "nan", "NONE", "nd", " ND", "x" * 256, 'a"b\nc']
RAW_DATES = [
    *(str(day(offset)) for offset in (-40, 1, 2, 3, 30, 60, 61)),
    *(
        None,
        "",
        "2024-02-30",
        "2024-1-2",
        " 2024-01-02",
        "2024-01-02\n",
        "2024-01-02T00",
    ),
    *("02/01/2024", "31/02/2024", "0204-01-02", "9999-12-31"),
]
RAW_NUMBERS = [
    *(
        "1",
        "1,5",
        " 2.25 ",
        "-0",
        "+.5",
        "5.",
        "1e3",
        "1,5E-2",
        "0.005",
        "-0.005",
        "7",
        "80",
    ),
    *(
        None,
        "",
        "NaN",
        "inf",
        "1.234,56",
        "R$ 10,00",
        "(15,20)",
        "1 2",
        "1e",
        "0x10",
        "\t1",
        "1d",
    ),
    *(
        "0.0000000000005",
        "1e18",
        "999999999999999999",
        "2147483647.5",
        "9999999999999999.995",
    ),
]


def write_edge_case_snapshot(output_dir, seed=1):
    """Write the tables to ``output_dir`` as Parquet. The ``landed_files`` table is empty."""
    rng = random.Random(seed)
    rows_by_table = {
        "landed_files": [],
        "cad_fi_raw": _generate_raw_registry(rng),
        "inf_diario_raw": _generate_raw_daily(rng),
        "cad_fi_extracts": _generate_registry_extracts(rng),
        "lake_cad_fi": [
            _generate_fund_attributes(rng, key, TEXTS) for key in [*KEYS[:12], "new"]
        ],
        "lake_inf_diario": _generate_lake_daily(rng),
        "dim_fund": _generate_fund_versions(rng),
        "dim_date": _generate_calendar(rng),
        "fact_informe_diario": _generate_facts(rng),
    }
    for name, schema in SCHEMAS.items():
        rows = list(rows_by_table[name])
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(schema, rows)[0], output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _sample_default_or_edge_case(rng, default, edge_cases, edge_case_rate=0.1):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _generate_fund_attributes(rng, key, edge_case_texts):
    return {"cnpj_fundo": key} | {
        name: _sample_default_or_edge_case(rng, "a", edge_case_texts)
        for name in ATTRIBUTES
    }


def _generate_raw_registry(rng):
    for row_id in range(-5, 150):
        yield _generate_fund_attributes(rng, rng.choice(RAW_KEYS), RAW_TEXTS) | {
            "row_id": row_id
        }


def _generate_raw_daily(rng):
    for row_id in range(-5, 900):
        yield {
            "row_id": row_id,
            "file_name": rng.choice(["a.csv", "A.csv", "b c%.csv"]),
            "landed_at": datetime(
                2024, 1, rng.choice([2, 16, 17]), rng.choice([0, 23])
            ),
            "cnpj_fundo": _sample_default_or_edge_case(rng, HOT_KEY, RAW_KEYS, 0.7),
            "id_subclasse": rng.choice([None, "NA", "s1", "s2"]),
            "dt_comptc": rng.choice(RAW_DATES),
        } | {name: rng.choice(RAW_NUMBERS) for name in REPORTED_MEASURES}


def _generate_registry_extracts(rng):
    for key in KEYS:
        for offset in rng.sample(range(0, 180, 30), 4):
            row = _generate_fund_attributes(rng, key, [None, "A"]) | {
                "extract_date": day(offset)
            }
            yield from [row] * rng.choice([1, 1, 3])


def _generate_lake_daily(rng):
    values = ["0", "1", "0.005", "-0.005", "1.0000005", "2.5", "104.123456789012"]
    for key in [*KEYS, "new", "unregistered"]:
        for offset in rng.sample(range(-45, 60), 12):
            for file_name in rng.sample(["a.csv", "A.csv", "é.csv"], rng.randint(1, 3)):
                measures = {
                    measure: _sample_default_or_edge_case(rng, "1", values, 0.3)
                    for measure in MEASURES
                }
                yield {
                    "cnpj_fundo": key,
                    "dt_comptc": day(offset),
                    "file_name": file_name,
                } | measures


def _generate_fund_versions(rng):
    keys = [HOT_KEY] * 40 + rng.choices(KEYS[1:-1], k=60)
    for fund_sk, key in zip(rng.sample(range(1000), len(keys)), keys):
        valid_from = day(rng.randrange(-200, 30, 10))
        valid_to = rng.choice(
            [None, date.max, *(valid_from + timedelta(n) for n in (-10, 0, 10, 90))]
        )
        yield _generate_fund_attributes(rng, key, [*TEXTS, None]) | {
            "fund_sk": fund_sk,
            "denom_social": rng.choice(TEXTS),
            "gestor": _sample_default_or_edge_case(rng, "a", [*TEXTS, None], 0.4),
            "valid_from": valid_from,
            "valid_to": valid_to,
            "is_current": rng.random() < (0.05 if key == HOT_KEY else 0.4),
        }


def _generate_calendar(rng):
    for dt in map(day, rng.sample(range(-190, 1), 170)):
        quarter = (dt.month + 2) // 3
        date_parts = dt.day, dt.month, f"{dt:%B}", quarter, dt.year
        yield int(f"{dt:%Y%m%d}"), dt, *date_parts


def _generate_facts(rng):
    market_returns = [rng.gauss(0, 0.03) for _ in range(200)]
    reports = [
        row for key in KEYS for row in _generate_reports(rng, key, market_returns)
    ]
    reports_by_arrival = sorted(
        reports,
        key=lambda row: _sample_default_or_edge_case(
            rng, row["dt_comptc"], [day(-30), day(99)]
        ),
    )
    return [
        row | {"informe_id": 3 * i - 50} for i, row in enumerate(reports_by_arrival)
    ]


def _generate_reports(rng, key, market_returns):
    edge_case_amounts = [
        None,
        0,
        "-5.01",
        "0.01",
        "9999999999999999.99",
        "-9999999999999999.99",
    ]
    price, net_flow = 100.0, 5
    n_days = 200 if key == HOT_KEY else rng.choice([1, 25, 150, 200, 200])
    for offset, market_return in zip(range(-188, 12), market_returns[:n_days]):
        if key != KEYS[1] and not -100 < offset < -90:
            price *= 1 + market_return + rng.gauss(0, 0.002)
        net_flow = _sample_default_or_edge_case(rng, net_flow, [-7, -3, 5], 0.2)
        edge_case_prices = [
            None,
            None,
            0,
            -1,
            "0.000001",
            "999999999999.999999",
            f"{price * 100:.6f}",
        ]
        for _ in range(
            6 if key == HOT_KEY else _sample_default_or_edge_case(rng, 1, [0, 2])
        ):
            amounts = {
                name: _sample_default_or_edge_case(
                    rng, f"{price * 9:.2f}", edge_case_amounts
                )
                for name in MEASURES
            }
            yield amounts | {
                "cnpj_fundo": key,
                "dt_comptc": day(offset),
                "vl_quota": _sample_default_or_edge_case(
                    rng, f"{price:.6f}", edge_case_prices, 0.04
                ),
                "nr_cotst": _sample_default_or_edge_case(
                    rng, 10, [None, 0, -1, 2**31 - 1]
                ),
                "capt_liquida_dia": _sample_default_or_edge_case(
                    rng, Decimal(net_flow) / 100, edge_case_amounts
                ),
            }
