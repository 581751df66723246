"""DuckDB reference SQL that computes the expected results of the warehouse queries in tests.

Newly generated surrogate key values are unspecified, so the statements ending in ``_WITHOUT_IDS``
omit that column.
"""

from fundlake.queries.common_sql import (
    ALL_MEASURES_IN_RANGE,
    ATTRIBUTE_LIST,
    CURRENT_FUNDS,
    DAILY,
    LATEST_IN_LAKE,
    MEASURE_LIST,
    NEW_FACTS,
    ROUNDED_MEASURES,
    STORED_STATE,
    TYPED_DAILY,
    expand_template,
)
from fundlake.schemas import ATTRIBUTES, DIM_FUND, MEASURES

_INCOMING_FUNDS_CTE = f"""
incoming AS (
    SELECT * REPLACE ({STORED_STATE}),
        DATE '2024-03-01' AS valid_from, NULL::DATE AS valid_to, true AS is_current
    FROM lake_cad_fi
)"""
_WITHIN_MAX_LENGTHS = " AND ".join(
    f"len({name}) <= {max_length}" for name, max_length in DIM_FUND.max_lengths.items()
)
_NEW_FUNDS_CTES = f"""{_INCOMING_FUNDS_CTE},
unseen AS (SELECT * FROM incoming ANTI JOIN dim_fund USING (cnpj_fundo)),
funds_check AS (SELECT coalesce(bool_and({_WITHIN_MAX_LENGTHS}), true) AS passed FROM unseen),
new_funds AS (SELECT * FROM unseen WHERE (SELECT passed FROM funds_check))"""

LOAD_FUND_DIMENSION_WITHOUT_IDS = f"WITH {_NEW_FUNDS_CTES} SELECT * FROM new_funds"

LOAD_DAILY_FACTS_WITHOUT_IDS = (
    f"WITH {NEW_FACTS} SELECT * EXCLUDE (file_name) FROM new_facts"
)

_CALENDAR_COLUMNS = """
    strftime(d, '%Y%m%d')::BIGINT AS date_id, d::DATE AS full_date, day(d)::INT AS day,
    month(d)::INT AS month, monthname(d) AS month_name, quarter(d)::INT AS quarter,
    year(d)::INT AS year"""
_YEAR_2024 = (
    "generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS days(d)"
)

LOAD_CALENDAR_ONCE = f"""
SELECT 'new' AS warehouse, {_CALENDAR_COLUMNS} FROM {_YEAR_2024}
UNION ALL
SELECT 'stored', {_CALENDAR_COLUMNS} FROM {_YEAR_2024} WHERE NOT EXISTS (FROM dim_date)
"""

EXTEND_CALENDAR = f"""
WITH days AS (
    SELECT unnest(generate_series(min(dt_comptc), max(dt_comptc), INTERVAL 1 DAY)) AS d
    FROM (SELECT dt_comptc FROM fact_informe_diario UNION SELECT dt_comptc FROM lake_inf_diario)
)
SELECT {_CALENDAR_COLUMNS} FROM days WHERE d NOT IN (SELECT full_date FROM dim_date)
"""

_LOADED_TABLES_CTES = f"""{_NEW_FUNDS_CTES},
funds AS (SELECT *, 1 AS stored FROM dim_fund UNION ALL BY NAME SELECT * FROM new_funds),
days AS (
    SELECT full_date, 1 AS stored FROM dim_date
    UNION ALL SELECT d, NULL FROM {_YEAR_2024}
    WHERE NOT EXISTS (FROM dim_date) AND (SELECT passed FROM funds_check)
),
offered AS (
    SELECT * FROM lake_inf_diario
    SEMI JOIN funds USING (cnpj_fundo) ANTI JOIN fact_informe_diario USING (cnpj_fundo, dt_comptc)
),
facts_check AS (SELECT coalesce(bool_and({ALL_MEASURES_IN_RANGE}), true) AS passed FROM offered),
facts AS (
    SELECT *, 1 AS stored FROM fact_informe_diario
    UNION ALL BY NAME SELECT cnpj_fundo, dt_comptc, {ROUNDED_MEASURES} FROM offered
    WHERE (SELECT passed FROM funds_check) AND (SELECT passed FROM facts_check)
)"""
_ROW_COUNT_COLUMNS = """count(stored) AS rows_before, count(*) - count(stored) AS rows_added,
    count(*) AS rows_after"""
_LOAD_STATUS_BRANCHES = (
    "WHEN count(*) > count(stored) THEN 'loaded' ELSE 'unchanged' END"
)
_CASE_FUNDS_REJECTED = "CASE WHEN NOT (SELECT passed FROM funds_check)"

LOAD_STAR_SCHEMA = f"""
WITH {_LOADED_TABLES_CTES}
SELECT 'dim_fund' AS table_name, {_ROW_COUNT_COLUMNS}, count(DISTINCT cnpj_fundo) AS n_keys,
    {_CASE_FUNDS_REJECTED} THEN 'refused' {_LOAD_STATUS_BRANCHES} AS status
FROM funds
UNION ALL
SELECT 'dim_date', {_ROW_COUNT_COLUMNS}, count(DISTINCT full_date),
    {_CASE_FUNDS_REJECTED} THEN 'skipped' {_LOAD_STATUS_BRANCHES}
FROM days
UNION ALL
SELECT 'fact_informe_diario', {_ROW_COUNT_COLUMNS}, count(DISTINCT cnpj_fundo),
    {_CASE_FUNDS_REJECTED} THEN 'skipped'
    WHEN NOT (SELECT passed FROM facts_check) THEN 'refused' {_LOAD_STATUS_BRANCHES}
FROM facts
"""

RESUME_STOPPED_LOAD = f"""
WITH {_LOADED_TABLES_CTES}
SELECT cnpj_fundo, count(is_current) AS n_versions, count(*) FILTER (is_current) AS n_current,
    count(dt_comptc) AS n_facts, count(dt_comptc) AS n_ids, max(dt_comptc) AS last_date,
    coalesce(sum(capt_liquida_dia), 0) AS net_flow
FROM (SELECT * FROM funds UNION ALL BY NAME SELECT * FROM facts)
GROUP BY ALL
"""

LOAD_WITH_QUARANTINE = f"""
WITH {TYPED_DAILY}
SELECT row_id, cnpj_fundo, dt_comptc,
    CASE
        WHEN cnpj_fundo IS NULL THEN 'bad_key'
        WHEN dt_comptc IS NULL THEN 'bad_date'
        WHEN row_id > min(row_id) OVER (PARTITION BY file_name, cnpj_fundo, dt_comptc)
            THEN 'duplicate'
        WHEN cnpj_fundo NOT IN (SELECT cnpj_fundo FROM dim_fund) THEN 'unknown_fund'
        WHEN stored THEN 'already_stored'
        WHEN NOT ({ALL_MEASURES_IN_RANGE}) THEN 'overflow'
        ELSE 'loaded'
    END AS outcome
FROM typed_daily
LEFT JOIN (SELECT DISTINCT cnpj_fundo, dt_comptc, true AS stored FROM fact_informe_diario)
    USING (cnpj_fundo, dt_comptc)
"""

REPLAY_QUARANTINE = f"""
WITH {TYPED_DAILY}, {_NEW_FUNDS_CTES},
set_aside AS (
    SELECT row_id, outcome AS first_outcome FROM ({LOAD_WITH_QUARANTINE}) WHERE outcome <> 'loaded'
)
SELECT row_id, cnpj_fundo, dt_comptc, first_outcome,
    CASE
        WHEN first_outcome <> 'unknown_fund' THEN first_outcome
        WHEN cnpj_fundo NOT IN (SELECT cnpj_fundo FROM new_funds) THEN 'unknown_fund'
        WHEN stored THEN 'already_stored'
        WHEN NOT ({ALL_MEASURES_IN_RANGE}) THEN 'overflow'
        ELSE 'loaded'
    END AS outcome
FROM typed_daily JOIN set_aside USING (row_id)
LEFT JOIN (SELECT DISTINCT cnpj_fundo, dt_comptc, true AS stored FROM fact_informe_diario)
    USING (cnpj_fundo, dt_comptc)
"""

LOAD_UNREGISTERED_FUNDS = f"""
WITH unknown AS (
    SELECT cnpj_fundo, min(dt_comptc) AS valid_from
    FROM lake_inf_diario
    ANTI JOIN dim_fund USING (cnpj_fundo) ANTI JOIN lake_cad_fi USING (cnpj_fundo)
    GROUP BY 1
),
placeholders AS (FROM unknown WHERE (SELECT max(len(cnpj_fundo)) <= 14 FROM unknown)),
offered AS (
    SELECT * FROM lake_inf_diario
    SEMI JOIN (FROM dim_fund UNION ALL BY NAME FROM placeholders) USING (cnpj_fundo)
    ANTI JOIN fact_informe_diario USING (cnpj_fundo, dt_comptc)
),
loaded AS (FROM offered WHERE (SELECT bool_and({ALL_MEASURES_IN_RANGE}) FROM offered))
SELECT cnpj_fundo, valid_from, count(dt_comptc) AS n_loaded,
    coalesce(sum(round(capt_liquida_dia, 2)), 0) AS net_flow
FROM placeholders LEFT JOIN loaded USING (cnpj_fundo) GROUP BY ALL
"""

_MEASURES_DIFFER = expand_template("a.@ IS DISTINCT FROM b.@", MEASURES, " OR ")

UPSERT_RESTATED_REPORTS_WITHOUT_IDS = f"""
WITH {LATEST_IN_LAKE}, {DAILY},
offered AS (
    SELECT cnpj_fundo, dt_comptc, {ROUNDED_MEASURES}
    FROM (FROM latest_in_lake WHERE {ALL_MEASURES_IN_RANGE}) SEMI JOIN dim_fund USING (cnpj_fundo)
)
SELECT a.*,
    CASE WHEN b.informe_id IS NULL THEN 'inserted' WHEN {_MEASURES_DIFFER} THEN 'updated'
        ELSE 'kept' END AS action
FROM offered a LEFT JOIN daily b USING (cnpj_fundo, dt_comptc)
UNION ALL
SELECT * EXCLUDE (informe_id), 'kept' FROM fact_informe_diario
WHERE informe_id NOT IN (
    SELECT informe_id FROM daily SEMI JOIN offered USING (cnpj_fundo, dt_comptc)
)
"""

RELOAD_FACT_MONTH = f"""
WITH offered AS (
    SELECT * FROM lake_inf_diario SEMI JOIN dim_fund USING (cnpj_fundo)
    WHERE date_trunc('month', dt_comptc) = DATE '2024-01-01'
),
accepted AS (
    SELECT cnpj_fundo, dt_comptc, {ROUNDED_MEASURES}
    FROM offered WHERE (SELECT bool_and({ALL_MEASURES_IN_RANGE}) FROM offered)
),
facts AS (
    SELECT cnpj_fundo, dt_comptc, {MEASURE_LIST} FROM fact_informe_diario
    WHERE date_trunc('month', dt_comptc) <> DATE '2024-01-01' OR NOT EXISTS (FROM accepted)
    UNION ALL SELECT * FROM accepted
)
SELECT date_trunc('month', dt_comptc)::DATE AS month_start, count(*) AS n_rows, count(*) AS n_ids,
    count(DISTINCT cnpj_fundo) AS n_funds, coalesce(sum(capt_liquida_dia), 0) AS net_flow,
    coalesce(sum(vl_quota), 0) AS quote_sum
FROM facts GROUP BY ALL
"""

COMPACT_REPEATED_FACTS = f"""
WITH {DAILY}
SELECT a.*, count(*) - 1 AS n_removed, count(*) FILTER ({_MEASURES_DIFFER}) AS n_conflicting
FROM daily a JOIN fact_informe_diario b USING (cnpj_fundo, dt_comptc)
GROUP BY ALL
"""

FACT_LAYOUT_LOOKUPS = """
SELECT 'fund' AS lookup, * FROM fact_informe_diario
WHERE cnpj_fundo = (
    SELECT cnpj_fundo FROM fact_informe_diario GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
UNION ALL SELECT 'date', * FROM fact_informe_diario WHERE dt_comptc = DATE '2023-06-30'
"""

MERGE_FUND_VERSIONS_WITHOUT_IDS = f"""
WITH {_INCOMING_FUNDS_CTE}, {CURRENT_FUNDS},
opened AS (SELECT * FROM incoming ANTI JOIN current_funds USING (cnpj_fundo, {ATTRIBUTE_LIST})),
stored AS (
    SELECT * EXCLUDE (fund_sk),
        is_current AND cnpj_fundo IN (SELECT cnpj_fundo FROM opened) AS closes
    FROM dim_fund
)
SELECT * EXCLUDE (closes), 'kept' AS action FROM stored WHERE NOT closes
UNION ALL
SELECT * EXCLUDE (closes) REPLACE (DATE '2024-03-01' AS valid_to, false AS is_current), 'closed'
FROM stored WHERE closes
UNION ALL SELECT *, 'opened' FROM opened
"""

REBUILD_FUND_HISTORY = f"""
WITH marked AS (
    SELECT *, [{ATTRIBUTE_LIST}] IS DISTINCT FROM lag([{ATTRIBUTE_LIST}]) OVER w AS starts
    FROM (SELECT DISTINCT * FROM cad_fi_extracts)
    WINDOW w AS (PARTITION BY cnpj_fundo ORDER BY extract_date)
),
numbered AS (
    SELECT *,
        sum(starts::INT) OVER (PARTITION BY cnpj_fundo ORDER BY extract_date)::INT AS version_no
    FROM marked
),
versions AS (
    SELECT cnpj_fundo, version_no, {ATTRIBUTE_LIST}, min(extract_date) AS valid_from, count(*) AS n
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (n), lead(valid_from) OVER w AS valid_to,
    lead(valid_from) OVER w IS NULL AS is_current, n AS n_extracts
FROM versions WINDOW w AS (PARTITION BY cnpj_fundo ORDER BY version_no)
"""

_ATTRIBUTE_CHANGE_TEMPLATE = """
SELECT extract_date, cnpj_fundo, '@', 'changed', a.@, b.@
FROM earlier a JOIN later b USING (extract_date, cnpj_fundo) WHERE a.@ IS DISTINCT FROM b.@"""

REGISTRY_CHANGE_LOG = f"""
WITH steps AS (
    SELECT lag(extract_date) OVER (ORDER BY extract_date) AS old_date, extract_date AS new_date
    FROM (SELECT DISTINCT extract_date FROM cad_fi_extracts) QUALIFY old_date IS NOT NULL
),
earlier AS (
    SELECT DISTINCT * REPLACE (new_date AS extract_date)
    FROM cad_fi_extracts JOIN steps ON cad_fi_extracts.extract_date = old_date
),
later AS (SELECT DISTINCT * FROM cad_fi_extracts JOIN steps ON extract_date = new_date)
SELECT extract_date, cnpj_fundo, '' AS attribute, 'added' AS change_type,
    NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM later ANTI JOIN earlier USING (extract_date, cnpj_fundo)
UNION ALL SELECT extract_date, cnpj_fundo, '', 'removed', NULL, NULL
FROM earlier ANTI JOIN later USING (extract_date, cnpj_fundo)
UNION ALL {expand_template(_ATTRIBUTE_CHANGE_TEMPLATE, ATTRIBUTES, " UNION ALL ")}
"""

AUDIT_FUND_VERSIONS = """
SELECT cnpj_fundo, count(*) AS n_versions, count(*) FILTER (is_current) AS n_current,
    count(next_from) FILTER (valid_to IS NULL OR valid_to > next_from) AS n_overlaps,
    count(*) FILTER (valid_to < next_from) AS n_gaps,
    count(*) FILTER (valid_to < valid_from) AS n_reversed,
    count(*) FILTER (is_current <> (valid_to IS NULL)) AS n_flag_conflicts
FROM (
    SELECT *,
        lead(valid_from) OVER (PARTITION BY cnpj_fundo ORDER BY valid_from, fund_sk) AS next_from
    FROM dim_fund
)
GROUP BY ALL
HAVING n_current <> 1 OR n_overlaps + n_gaps + n_reversed + n_flag_conflicts > 0
"""

STAR_INTEGRITY_AUDIT = """
SELECT date_trunc('month', dt_comptc)::DATE AS month_start, count(*) AS n_rows,
    count(*) FILTER (n IS NULL) AS n_unknown_fund,
    count(DISTINCT cnpj_fundo) FILTER (n IS NULL) AS unknown_funds,
    count(*) FILTER (n = 0) AS n_no_current,
    count(*) FILTER (n > 1) AS n_many_current,
    count(*) FILTER (dt_comptc NOT IN (SELECT full_date FROM dim_date)) AS n_unknown_date,
    count(*) - count(DISTINCT (cnpj_fundo, dt_comptc)) AS n_surplus
FROM fact_informe_diario
LEFT JOIN (SELECT cnpj_fundo, count(*) FILTER (is_current) AS n FROM dim_fund GROUP BY 1)
    USING (cnpj_fundo)
GROUP BY 1
"""

RECONCILE_LAKE_WITH_WAREHOUSE = f"""
WITH {LATEST_IN_LAKE}, {DAILY}
SELECT dt_comptc,
    count(*) FILTER (informe_id IS NULL) AS n_lake_only,
    count(*) FILTER (file_name IS NULL) AS n_warehouse_only,
    count(file_name || informe_id) FILTER (NOT ({_MEASURES_DIFFER})) AS n_equal,
    count(file_name || informe_id) FILTER ({_MEASURES_DIFFER}) AS n_different,
    coalesce(sum(a.capt_liquida_dia), 0) - coalesce(sum(b.capt_liquida_dia), 0) AS net_flow_gap
FROM (SELECT cnpj_fundo, dt_comptc, file_name, {ROUNDED_MEASURES} FROM latest_in_lake) a
FULL JOIN daily b USING (cnpj_fundo, dt_comptc)
GROUP BY ALL
"""

EXPORT_TO_DATABASE = """
SELECT 'fact_informe_diario' AS table_name, count(*) AS n_rows, min(informe_id) AS min_id,
    max(informe_id) AS max_id, count(DISTINCT cnpj_fundo) AS n_keys,
    sum(capt_liquida_dia) AS net_flow
FROM fact_informe_diario
UNION ALL
SELECT 'dim_fund', count(*), min(fund_sk), max(fund_sk), count(DISTINCT cnpj_fundo), NULL
FROM dim_fund
UNION ALL
SELECT 'dim_date', count(*), min(date_id), max(date_id), count(DISTINCT full_date), NULL
FROM dim_date
"""

FUNDS_LOADED_INTO_DATABASE = f"""
WITH {_INCOMING_FUNDS_CTE},
funds AS (FROM incoming WHERE (SELECT bool_and({_WITHIN_MAX_LENGTHS}) FROM incoming)),
facts AS (
    FROM lake_inf_diario SEMI JOIN funds USING (cnpj_fundo)
    QUALIFY bool_and({ALL_MEASURES_IN_RANGE}) OVER (PARTITION BY file_name < 'inf_diario_fi_202402')
)
SELECT cnpj_fundo, denom_social, sg_uf, valid_to, is_current, count(dt_comptc) AS n_facts,
    count(DISTINCT dt_comptc) AS n_dates, coalesce(sum(round(capt_liquida_dia, 2)), 0) AS net_flow
FROM funds LEFT JOIN facts USING (cnpj_fundo) GROUP BY ALL
"""
