"""DuckDB reference SQL used to test the final output of the streaming jobs."""

from fundlake.queries.common_sql import (
    ALL_MEASURES_IN_RANGE,
    CLASS,
    CURRENT_FUNDS,
    LATEST_IN_LAKE,
    ROUNDED_MEASURES,
    TYPED_DAILY,
    percent_change,
)
from fundlake.queries.reports_sql import DAILY_RETURNS_REPORT
from fundlake.queries.warehouse_sql import REBUILD_FUND_HISTORY

STREAM_DAILY_RETURNS = DAILY_RETURNS_REPORT

STREAM_FUND_VERSIONS = (
    f"SELECT * EXCLUDE (version_no, n_extracts) FROM ({REBUILD_FUND_HISTORY})"
)

STREAM_DELIVERY_MONITOR = f"""
WITH {TYPED_DAILY},
delays AS (
    SELECT cnpj_fundo, dt_comptc, landed_at::DATE AS landing_day,
        CASE WHEN cnpj_fundo IS NOT NULL THEN landing_day - dt_comptc END AS delay
    FROM typed_daily
)
SELECT landing_day, count(*) AS n_rows,
    count(*) FILTER (cnpj_fundo IS NULL) AS n_bad_key,
    count(cnpj_fundo) FILTER (dt_comptc IS NULL) AS n_bad_date,
    count(*) FILTER (delay < 0) AS n_future,
    count(*) FILTER (delay > 14) AS n_late,
    count(*) FILTER (delay BETWEEN 0 AND 14) AS n_on_time,
    max(delay::INT) FILTER (delay >= 0) AS max_delay_days
FROM delays GROUP BY 1
"""

STREAM_LOAD_FACTS_WITHOUT_IDS = f"""
WITH {TYPED_DAILY}
SELECT cnpj_fundo, dt_comptc, {ROUNDED_MEASURES}
FROM (FROM typed_daily WHERE dt_comptc IS NOT NULL AND {ALL_MEASURES_IN_RANGE})
SEMI JOIN dim_fund USING (cnpj_fundo)
ANTI JOIN fact_informe_diario USING (cnpj_fundo, dt_comptc)
QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY row_id) = 1
"""

STREAM_LATEST_POSITIONS = """
SELECT cnpj_fundo, informe_id, dt_comptc, vl_quota, vl_patrim_liq, nr_cotst,
    count(*) OVER fund AS n_reports, max(vl_quota) OVER fund AS peak_quote
FROM fact_informe_diario
WINDOW fund AS (PARTITION BY cnpj_fundo)
QUALIFY row_number() OVER (fund ORDER BY dt_comptc DESC, informe_id DESC) = 1
"""

STREAM_WEEKLY_CLASS_FLOWS = f"""
WITH {LATEST_IN_LAKE}, {CURRENT_FUNDS}
SELECT {CLASS} AS classe, date_trunc('week', dt_comptc)::DATE AS week_start, count(*) AS n_reports,
    sum(round(captc_dia, 2)) AS inflow, sum(round(resg_dia, 2)) AS redemptions,
    sum(round(capt_liquida_dia, 2)) AS net_flow
FROM latest_in_lake LEFT JOIN current_funds USING (cnpj_fundo) GROUP BY 1, 2
"""

STREAM_DRAWDOWN_ALERTS = f"""
WITH accepted AS (
    SELECT informe_id, cnpj_fundo, dt_comptc, vl_quota FROM fact_informe_diario WHERE vl_quota > 0
    QUALIFY dt_comptc > coalesce(max(dt_comptc) OVER (
        PARTITION BY cnpj_fundo ORDER BY informe_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), '-infinity')
),
peaks AS (
    SELECT *, max(vl_quota) OVER (PARTITION BY cnpj_fundo ORDER BY informe_id) AS peak_quote
    FROM accepted
),
spells AS (
    SELECT *, count(*) FILTER (vl_quota = peak_quote)
        OVER (PARTITION BY cnpj_fundo ORDER BY informe_id) AS spell
    FROM peaks
)
SELECT * EXCLUDE (spell), {percent_change("vl_quota", "peak_quote", 5, 2)} AS drawdown_pct
FROM spells WHERE vl_quota <= 0.9 * peak_quote::DECIMAL(24,6)
QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, spell ORDER BY informe_id) = 1
"""
