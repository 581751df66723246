"""Shared fragments of the DuckDB reference SQL used to test the queries.

The statements in the ``*_sql`` modules define each query's expected result and favour clarity
over scalability. They are not run by any job.
"""

from __future__ import annotations

from collections.abc import Iterable

from fundlake.functions.text import NULL_TOKENS
from fundlake.schemas import ATTRIBUTES, REPORTED_MEASURES, MEASURES


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Build SQL for exact division, rounded half away from zero. DuckDB divides decimals as doubles."""
    n, d = (
        f"(({term})::DECIMAL(31,6) * 1000000)::HUGEINT"
        for term in (numerator, denominator)
    )
    magnitude = f"(2 * abs({n}) * {10**scale} + abs({d})) // (2 * nullif(abs({d}), 0))"
    unscaled_value = f"(sign({n}) * sign({d}) * ({magnitude}))::DECIMAL(30,0)"
    return f"({unscaled_value} * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def percent_change(value: str, base: str, precision: int, scale: int) -> str:
    """Build SQL for the exact percent change from ``base`` to ``value``."""
    return ratio(f"({value}::DECIMAL(24,6) - {base}) * 100", base, precision, scale)


def fits(measure: str) -> str:
    """Build a SQL predicate that checks the rounded measure is in range for its fact column."""
    if measure == "nr_cotst":
        return "round(nr_cotst) BETWEEN -2147483648 AND 2147483647"
    return f"abs(round({measure}, {MEASURE_SCALES[measure]})) < {10 ** (18 - MEASURE_SCALES[measure])}"


MEASURE_SCALES = {
    name: {"vl_quota": 6, "nr_cotst": 0}.get(name, 2) for name in MEASURES
}

ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
MEASURE_LIST = ", ".join(MEASURES)
ALL_MEASURES_IN_RANGE = " AND ".join(map(fits, MEASURES))
ROUNDED_MEASURES = ", ".join(
    f"round({name}, {MEASURE_SCALES[name]}) AS {name}" for name in MEASURES
)

# Templates for cleaning string columns; @ is the column name placeholder.
TEXT = "CASE WHEN @ NOT IN ({}) THEN @ END".format(expand_template("'@'", NULL_TOKENS))
IS_NUMBER = (
    "regexp_full_match(@, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')"
)
NUMBER = f"CASE WHEN {IS_NUMBER} THEN try_cast(replace(trim(@), ',', '.') AS DECIMAL(30,12)) END"

_DIGITS = f"regexp_replace({expand_template(TEXT, ['cnpj_fundo'])}, '[^0-9]', '', 'g')"
KEY = f"CASE WHEN len({_DIGITS}) <= 14 THEN nullif(lpad({_DIGITS}, 14, '0'), repeat('0', 14)) END"
DATE = """CASE WHEN regexp_full_match(dt_comptc, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND dt_comptc >= '0001' THEN try_cast(dt_comptc AS DATE) END"""

REGISTRY_RECORDS = f"""
registry_records AS (
    SELECT row_id, {KEY} AS cnpj_fundo, {expand_template(f"{TEXT} AS @", ATTRIBUTES)} FROM cad_fi_raw
)"""

CLEAN_REGISTRY = f"""{REGISTRY_RECORDS},
classed AS (
    SELECT * REPLACE (
        CASE WHEN classe NOT IN ('ND', 'NONE', 'NÃO INFORMADO') THEN classe ELSE tp_fundo END
        AS classe
    )
    FROM registry_records
    WHERE cnpj_fundo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo ORDER BY row_id) = 1
),
clean_registry AS (
    SELECT cnpj_fundo, {expand_template("coalesce(@, 'NÃO INFORMADO') AS @", ATTRIBUTES)} FROM classed
)"""

TYPED_DAILY = f"""
typed_daily AS (
    SELECT *, captc_dia - resg_dia AS capt_liquida_dia
    FROM (
        SELECT row_id, file_name, landed_at, id_subclasse, {KEY} AS cnpj_fundo, {DATE} AS dt_comptc,
            {expand_template(f"coalesce({NUMBER}, 0) AS @", REPORTED_MEASURES)}
        FROM inf_diario_raw
    )
)"""

CLEAN_DAILY = f"""{TYPED_DAILY},
clean_daily AS (
    SELECT cnpj_fundo, dt_comptc, {MEASURE_LIST}, file_name
    FROM typed_daily
    WHERE cnpj_fundo IS NOT NULL AND dt_comptc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, cnpj_fundo, dt_comptc ORDER BY row_id) = 1
)"""

STORED_STATE = "CASE WHEN sg_uf = 'NÃO INFORMADO' THEN 'ND' ELSE sg_uf END AS sg_uf"

NEW_FACTS = f"""
offered AS (
    SELECT * FROM lake_inf_diario
    SEMI JOIN dim_fund USING (cnpj_fundo)
    ANTI JOIN fact_informe_diario USING (cnpj_fundo, dt_comptc)
),
new_facts AS (
    SELECT cnpj_fundo, dt_comptc, {ROUNDED_MEASURES}, file_name
    FROM offered WHERE (SELECT bool_and({ALL_MEASURES_IN_RANGE}) FROM offered)
)"""

CURRENT_FUNDS = """
current_funds AS (
    SELECT * FROM dim_fund WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo ORDER BY fund_sk DESC) = 1
)"""

CLASS = "coalesce(classe, 'NÃO INFORMADO')"

LATEST_IN_LAKE = """
latest_in_lake AS (
    SELECT * FROM lake_inf_diario
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY file_name DESC) = 1
)"""

DAILY = """
daily AS (
    SELECT * FROM fact_informe_diario
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY informe_id DESC) = 1
)"""

QUOTES = f"""{DAILY},
quotes AS (SELECT * FROM daily WHERE vl_quota > 0)"""

BY_DATE = "PARTITION BY cnpj_fundo ORDER BY dt_comptc"

RETURNS = f"""{QUOTES},
all_returns AS (
    SELECT *, lag(vl_quota) OVER w AS previous_quote, lag(vl_patrim_liq) OVER w AS previous_assets,
        vl_quota::DOUBLE / lag(vl_quota::DOUBLE) OVER w - 1 AS daily_return
    FROM quotes WINDOW w AS ({BY_DATE})
    QUALIFY daily_return IS NOT NULL
),
kept_returns AS (
    SELECT * FROM all_returns
    WHERE 2 * vl_quota::DECIMAL(24,6) BETWEEN previous_quote AND 3 * previous_quote::DECIMAL(24,6)
)"""
