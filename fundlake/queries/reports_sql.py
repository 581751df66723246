"""DuckDB reference SQL used to test the returns and drawdown reports."""

from fundlake.queries.common_sql import (
    ALL_MEASURES_IN_RANGE,
    DAILY,
    LATEST_IN_LAKE,
    NEW_FACTS,
    ROUNDED_MEASURES,
    percent_change,
    ratio,
)
from fundlake.queries.warehouse_sql import MERGE_FUND_VERSIONS_WITHOUT_IDS

_STORED_FACTS = "facts AS (SELECT *, '' AS file_name FROM fact_informe_diario)"
_STORED_AND_NEW_FACTS = f"""{NEW_FACTS},
facts AS (SELECT * FROM fact_informe_diario UNION ALL BY NAME SELECT * FROM new_facts)"""
_RESTATED_FACTS = f"""{LATEST_IN_LAKE}, {DAILY},
merged AS (
    SELECT informe_id, cnpj_fundo, dt_comptc, {ROUNDED_MEASURES}, file_name
    FROM (FROM latest_in_lake WHERE {ALL_MEASURES_IN_RANGE})
    SEMI JOIN funds USING (cnpj_fundo)
    LEFT JOIN (SELECT informe_id, cnpj_fundo, dt_comptc FROM daily) USING (cnpj_fundo, dt_comptc)
),
facts AS (
    FROM fact_informe_diario ANTI JOIN merged USING (informe_id) UNION ALL BY NAME FROM merged
)"""
_STORED_FUNDS = "funds AS (FROM dim_fund)"
_MERGED_FUNDS = f"""
renewed AS (FROM ({MERGE_FUND_VERSIONS_WITHOUT_IDS}) WHERE action = 'opened'),
funds AS (FROM dim_fund ANTI JOIN renewed USING (cnpj_fundo) UNION ALL BY NAME FROM renewed)"""

_FUND_WINDOW = "PARTITION BY cnpj_fundo ORDER BY dt_comptc, informe_id, file_name"

_RETURNS = f"""
lagged AS (SELECT *, lag(vl_quota) OVER ({_FUND_WINDOW}) AS previous FROM facts),
summed AS (
    SELECT denom_social, cnpj_fundo, dt_comptc, vl_quota, previous,
        sum(capt_liquida_dia) OVER recent AS flow, count(capt_liquida_dia) OVER recent AS n_flows
    FROM lagged JOIN funds USING (cnpj_fundo)
    WHERE is_current AND previous IS NOT NULL
    WINDOW recent AS ({_FUND_WINDOW}, fund_sk ROWS 6 PRECEDING)
)
SELECT denom_social, cnpj_fundo, dt_comptc, vl_quota,
    {percent_change("vl_quota", "previous", 28, 4)} AS retorno_diario_pct,
    {ratio("flow", "n_flows", 18, 2)} AS media_movel_captacao_7d
FROM summed
"""

_DRAWDOWNS = f"""
SELECT cnpj_fundo, dt_comptc, vl_quota, peak AS cota_maxima_historica,
    {percent_change("vl_quota", "peak", 28, 2)} AS drawdown_pct
FROM (SELECT *, max(vl_quota) OVER ({_FUND_WINDOW}) AS peak FROM facts)
ORDER BY drawdown_pct NULLS LAST
"""

DAILY_RETURNS_REPORT = f"WITH {_STORED_FACTS}, {_STORED_FUNDS}, {_RETURNS}"
DRAWDOWN_REPORT = f"WITH {_STORED_FACTS} {_DRAWDOWNS}"
REFRESH_RETURNS_REPORT = f"WITH {_STORED_AND_NEW_FACTS}, {_STORED_FUNDS}, {_RETURNS}"
REFRESH_DRAWDOWN_REPORT = f"WITH {_STORED_AND_NEW_FACTS} {_DRAWDOWNS}"
REFRESH_AFTER_CORRECTIONS = f"WITH {_STORED_FUNDS}, {_RESTATED_FACTS}, {_RETURNS}"
REFRESH_AFTER_FUND_CHANGES = f"WITH {_STORED_FACTS}, {_MERGED_FUNDS}, {_RETURNS}"
UPDATE_WAREHOUSE_AND_REPORTS = f"""
WITH {_MERGED_FUNDS}, {_RESTATED_FACTS}
SELECT 'returns' AS report, * FROM (WITH {_RETURNS})
UNION ALL BY NAME
SELECT 'drawdown' AS report, * FROM ({_DRAWDOWNS})
"""
