"""DuckDB reference SQL used to test the cleaning queries."""

from fundlake.plans.subclasses import SUMMED_MEASURES
from fundlake.queries.common_sql import (
    CLEAN_DAILY,
    CLEAN_REGISTRY,
    DATE,
    IS_NUMBER,
    KEY,
    MEASURE_LIST,
    NUMBER,
    REGISTRY_RECORDS,
    STORED_STATE,
    TEXT,
    TYPED_DAILY,
    expand_template,
    fits,
)
from fundlake.schemas import ATTRIBUTES, DIM_FUND, REPORTED_MEASURES, MEASURES

CLEAN_REGISTRY_ROWS = f"WITH {CLEAN_REGISTRY} SELECT * FROM clean_registry"

CLEAN_DAILY_ROWS = f"WITH {CLEAN_DAILY} SELECT * FROM clean_daily"

_COUNTS = "count(*) AS n_rows, count(*) - count(cnpj_fundo) AS null_keys"
_DUPLICATE_COUNT = "count(*) - count(DISTINCT [cnpj_fundo]) AS duplicate_keys"

QUALITY_GATE = f"""
WITH counts AS (
    SELECT 'cad_fi_raw' AS dataset, {_COUNTS}, {_DUPLICATE_COUNT} FROM cad_fi_raw
    UNION ALL SELECT 'lake_cad_fi', {_COUNTS}, {_DUPLICATE_COUNT} FROM lake_cad_fi
    UNION ALL SELECT 'inf_diario_raw', {_COUNTS}, NULL FROM inf_diario_raw
    UNION ALL SELECT 'lake_inf_diario', {_COUNTS}, NULL FROM lake_inf_diario
    UNION ALL SELECT 'extract_' || extract_date, {_COUNTS}, {_DUPLICATE_COUNT}
        FROM cad_fi_extracts GROUP BY extract_date
),
checked AS (
    SELECT *, CASE WHEN n_rows = 0 THEN 'empty' WHEN null_keys > 0 THEN 'null_keys'
        WHEN duplicate_keys > 0 THEN 'duplicate_keys' ELSE 'ok' END AS reason
    FROM counts
)
SELECT * EXCLUDE (reason), reason = 'ok' AS passed, reason FROM checked
"""

STAGE_VOLUME_AUDIT = f"""
WITH {CLEAN_REGISTRY}, {CLEAN_DAILY}
SELECT 'registry' AS dataset, 'read' AS stage, count(*) AS n_rows FROM cad_fi_raw
UNION ALL SELECT 'registry', 'valid_key', count(cnpj_fundo) FROM registry_records
UNION ALL SELECT 'registry', 'deduplicated', count(*) FROM clean_registry
UNION ALL SELECT 'daily', 'read', count(*) FROM inf_diario_raw
UNION ALL SELECT 'daily', 'valid_key', count(cnpj_fundo) FROM typed_daily
UNION ALL SELECT 'daily', 'valid_date', count(cnpj_fundo) FROM typed_daily WHERE dt_comptc NOTNULL
UNION ALL SELECT 'daily', 'deduplicated', count(*) FROM clean_daily
UNION ALL SELECT 'daily', 'known_fund', count(*)
    FROM clean_daily SEMI JOIN clean_registry USING (cnpj_fundo)
"""

_ATTRIBUTE_VALUES = (
    "SELECT row_id, cnpj_fundo, '@' AS attribute, @ AS value FROM registry_records"
)

REGISTRY_CONFLICTS = f"""
WITH {REGISTRY_RECORDS},
cells AS (
    SELECT *,
        first_value(value) OVER (PARTITION BY cnpj_fundo, attribute ORDER BY row_id) AS kept_value
    FROM ({expand_template(_ATTRIBUTE_VALUES, ATTRIBUTES, " UNION ALL ")})
    WHERE cnpj_fundo IS NOT NULL
)
SELECT cnpj_fundo, attribute, count(*) AS n_rows, count(DISTINCT [value]) AS n_values, kept_value,
    count(*) FILTER (value IS DISTINCT FROM kept_value) AS n_differing
FROM cells GROUP BY ALL HAVING n_values > 1
"""

_MEASURE_KINDS = f"""
SELECT file_name, '@' AS measure,
    CASE WHEN {TEXT} IS NULL THEN 'missing' WHEN NOT {IS_NUMBER} THEN 'unparsable'
        WHEN {NUMBER} IS NULL THEN 'too_large' WHEN {NUMBER} = 0 THEN 'zero'
        ELSE 'usable' END AS kind
FROM inf_diario_raw"""
_KINDS = ("missing", "unparsable", "too_large", "zero", "usable")

ZEROED_MEASURES_AUDIT = f"""
SELECT file_name, measure, count(*) AS n_rows, {expand_template("count(*) FILTER (kind = '@') AS n_@", _KINDS)}
FROM ({expand_template(_MEASURE_KINDS, REPORTED_MEASURES, " UNION ALL ")})
GROUP BY ALL
"""

_MAX_LENGTHS = DIM_FUND.max_lengths
_CHECKS = [
    *(
        ("dim_fund", name, "funds", f"len({name}) > {_MAX_LENGTHS[name]}")
        for name in ATTRIBUTES
    ),
    *(
        ("fact_informe_diario", name, "clean_daily", f"NOT ({fits(name)})")
        for name in MEASURES
    ),
]
_CHECK_RESULTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_checked,
        count(*) FILTER ({is_violation}) AS n_violations, min(cnpj_fundo) FILTER ({is_violation}) AS first_fund
    FROM {source_cte}""" for table, name, source_cte, is_violation in _CHECKS)

WAREHOUSE_CONSTRAINT_CHECK = f"""
WITH {CLEAN_REGISTRY}, {CLEAN_DAILY},
funds AS (SELECT * REPLACE ({STORED_STATE}) FROM clean_registry)
SELECT *, max(n_violations) OVER (PARTITION BY table_name) = 0 AS load_allowed
FROM ({_CHECK_RESULTS})
"""

_CHANGE = "last({0} ORDER BY file_name) - first({0} ORDER BY file_name)"

CROSS_FILE_RESTATEMENTS = f"""
SELECT cnpj_fundo, dt_comptc, count(DISTINCT file_name) AS n_files,
    min(file_name) AS first_file, max(file_name) AS last_file,
    count(DISTINCT ({MEASURE_LIST})) AS n_variants,
    {_CHANGE.format("vl_quota")} AS quote_change,
    {_CHANGE.format("vl_patrim_liq")} AS assets_change,
    {_CHANGE.format("capt_liquida_dia")} AS net_flow_change
FROM lake_inf_diario GROUP BY ALL HAVING n_files > 1
"""

_AMOUNT_PATTERN = r"(R\$ *)?-?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?"
_REPAIRED_AMOUNTS = f"""
SELECT row_id, file_name, '@', @,
    replace(regexp_replace(regexp_replace(@, '[^0-9,(-]', '', 'g'), '[(-]+', '-'), ',', '.')
FROM inf_diario_raw
WHERE NOT {IS_NUMBER} AND regexp_full_match(trim(@, ' '), '{_AMOUNT_PATTERN}|[(]{_AMOUNT_PATTERN}[)]')"""

REPAIR_RAW_VALUES = f"""
SELECT row_id, file_name, 'dt_comptc' AS column_name, dt_comptc AS as_filed,
    strftime(try_strptime(dt_comptc, '%d/%m/%Y'), '%Y-%m-%d') AS repaired
FROM inf_diario_raw WHERE dt_comptc LIKE '__/__/____' AND repaired IS NOT NULL
UNION ALL {expand_template(_REPAIRED_AMOUNTS, REPORTED_MEASURES, " UNION ALL ")}
"""

CONSOLIDATE_SUBCLASSES = f"""
WITH {TYPED_DAILY},
subclasses AS (
    SELECT *, vl_patrim_liq > 0 AND vl_quota > 0 AS priced FROM typed_daily
    WHERE cnpj_fundo IS NOT NULL AND dt_comptc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_fundo, dt_comptc, {expand_template(TEXT, ["id_subclasse"])}
        ORDER BY landed_at DESC, file_name DESC, row_id
    ) = 1
)
SELECT cnpj_fundo, dt_comptc, count(*) AS n_subclasses, {expand_template("sum(@) AS @", SUMMED_MEASURES)},
    sum(vl_patrim_liq) FILTER (priced) / sum(vl_patrim_liq / nullif(vl_quota, 0)) FILTER (priced)
        AS blended_quote
FROM subclasses GROUP BY ALL
"""

DELIVERY_COMPLETENESS = f"""
WITH {TYPED_DAILY},
arrivals AS (
    SELECT dt_comptc, min(landed_at)::DATE AS landed,
        first(vl_patrim_liq ORDER BY landed_at, file_name, row_id) AS at_first,
        first(vl_patrim_liq ORDER BY landed_at DESC, file_name DESC, row_id) AS at_last
    FROM typed_daily WHERE cnpj_fundo NOTNULL AND dt_comptc NOTNULL GROUP BY cnpj_fundo, dt_comptc
),
slips AS (
    SELECT DISTINCT dt_comptc, landed, strftime(dt_comptc, '%Y') AS filed,
        strftime(landed - back::INT, '%Y') AS meant
    FROM (SELECT DISTINCT dt_comptc, landed FROM arrivals), range(184) AS days(back)
    WHERE strftime(landed - back::INT, '%m%d') = strftime(dt_comptc, '%m%d') AND filed <> meant
        AND (hamming(filed, meant) = 1 OR list_sort(split(filed, '')) = list_sort(split(meant, '')))
),
reports AS (
    SELECT *, CASE WHEN landed >= dt_comptc AND meant IS NULL THEN landed - dt_comptc END AS delay
    FROM arrivals LEFT JOIN slips USING (dt_comptc, landed)
)
SELECT dt_comptc, count(*) AS n_funds, count(*) - count(delay) AS n_misdated,
    list(delay ORDER BY delay)[(count(delay) + 1) // 2]::INT AS days_to_half,
    list(delay ORDER BY delay)[(count(delay) * 95 + 99) // 100]::INT AS days_to_95_pct,
    max(delay)::INT AS days_to_all, count(*) FILTER (at_first <> at_last) AS n_revised,
    sum(at_first)::DECIMAL(28,2) AS first_assets, sum(at_last)::DECIMAL(28,2) AS final_assets
FROM reports GROUP BY 1
"""

_MEASURE_VALUES = (
    f"SELECT file_name, '@' AS measure, {NUMBER} AS value FROM inf_diario_raw"
)

DELIVERY_DRIFT = f"""
WITH counts AS (
    SELECT file_name, measure, count(*) AS n,
        CASE WHEN value IS NULL THEN 'unusable' WHEN value < 0 THEN 'negative'
            WHEN value = 0 THEN 'zero' WHEN value < 1 THEN 'fraction'
            ELSE len(floor(value)::BIGINT::VARCHAR) || '-digit' END AS band
    FROM ({expand_template(_MEASURE_VALUES, REPORTED_MEASURES, " UNION ALL ")}) GROUP BY ALL
),
shares AS (
    SELECT *, sum(n) OVER (PARTITION BY file_name, measure)::BIGINT AS n_values,
        n / n_values AS share,
        (sum(n) OVER (PARTITION BY measure, band) - n)
            / nullif(sum(n) OVER (PARTITION BY measure) - n_values, 0) AS usual_share
    FROM counts
)
SELECT file_name, measure, n_values,
    CASE WHEN usual_share NOTNULL THEN 1 - sum(least(share, usual_share)) OVER w END AS drift,
    band, share, usual_share
FROM shares WINDOW w AS (PARTITION BY file_name, measure)
QUALIFY row_number() OVER (w ORDER BY share - usual_share DESC, band DESC) = 1
"""

MISTYPED_REPORT_YEARS = f"""
WITH {TYPED_DAILY},
candidates AS (
    SELECT *, strftime(dt_comptc, '%Y') AS filed, (year(landed_at) - back)::VARCHAR AS meant,
        try_cast(meant || strftime(dt_comptc, '-%m-%d') AS DATE) AS proposed
    FROM (SELECT *, unnest([0, 1]) AS back FROM typed_daily WHERE cnpj_fundo NOTNULL)
)
SELECT row_id, file_name, cnpj_fundo, dt_comptc, proposed,
    NOT EXISTS (
        FROM typed_daily t WHERE t.cnpj_fundo = c.cnpj_fundo AND t.dt_comptc = c.proposed
    ) AS fills_gap
FROM candidates c
WHERE filed <> meant AND landed_at::DATE - proposed BETWEEN 0 AND 183
    AND (
        levenshtein(filed, meant) = 1 OR list_sort(split(filed, '')) = list_sort(split(meant, ''))
    )
"""

PROCESS_MIXED_DATE_FORMATS = f"""
WITH dated AS (
    SELECT *, {DATE} AS year_first,
        CASE WHEN regexp_full_match(dt_comptc, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
            AND NOT suffix(dt_comptc, '0000') THEN try_strptime(dt_comptc, '%d/%m/%Y')::DATE
        END AS day_first
    FROM inf_diario_raw
),
formats AS (
    SELECT file_name, arg_min(if(year_first NOTNULL, 'yyyy-MM-dd', 'dd/MM/yyyy'), row_id) AS form
    FROM dated WHERE coalesce(year_first, day_first) NOTNULL GROUP BY file_name
),
typed AS (
    SELECT row_id, file_name, form, {KEY} AS cnpj_fundo,
        if(form = 'yyyy-MM-dd', year_first, day_first) AS dt_comptc,
        {expand_template(f"coalesce({NUMBER}, 0) AS @", REPORTED_MEASURES)}
    FROM dated JOIN formats USING (file_name)
)
SELECT cnpj_fundo, dt_comptc, {expand_template("@", REPORTED_MEASURES)},
    captc_dia - resg_dia AS capt_liquida_dia, file_name, form AS date_format
FROM typed WHERE cnpj_fundo NOTNULL AND dt_comptc NOTNULL
QUALIFY row_number() OVER (PARTITION BY file_name, cnpj_fundo, dt_comptc ORDER BY row_id) = 1
"""
