"""DuckDB reference SQL that computes the expected results for the analytics query tests."""

from fundlake.queries.common_sql import (
    BY_DATE,
    CLASS,
    CURRENT_FUNDS,
    DAILY,
    QUOTES,
    RETURNS,
    expand_template,
    percent_change,
    ratio,
)

_PEAKS = (
    f"{QUOTES}, peaks AS (SELECT *, max(vl_quota) OVER ({BY_DATE}) AS peak FROM quotes)"
)

MAX_DRAWDOWN_PER_FUND = f"""
WITH {_PEAKS},
troughs AS (
    SELECT cnpj_fundo, dt_comptc AS day, vl_quota AS low, peak FROM peaks
    QUALIFY row_number() OVER (
        PARTITION BY cnpj_fundo ORDER BY {ratio("vl_quota", "peak", 30, 18)}, dt_comptc
    ) = 1
)
SELECT cnpj_fundo, count(*) AS n_quotes, {percent_change("low", "peak", 5, 2)} AS max_drawdown_pct,
    max(dt_comptc) FILTER (low < peak AND dt_comptc < day AND vl_quota = peak) AS peak_date,
    max(day) FILTER (low < peak) AS trough_date,
    min(dt_comptc) FILTER (low < peak AND dt_comptc > day AND vl_quota >= peak) AS recovery_date
FROM troughs JOIN quotes USING (cnpj_fundo)
GROUP BY cnpj_fundo, low, peak
"""

DRAWDOWN_EPISODES = f"""
WITH {_PEAKS},
numbered AS (
    SELECT *, row_number() OVER w AS nth, lag(dt_comptc) OVER w AS day_before,
        lead(dt_comptc) OVER w AS day_after
    FROM peaks WINDOW w AS ({BY_DATE})
),
runs AS (SELECT *, nth - row_number() OVER ({BY_DATE}) AS run FROM numbered WHERE vl_quota < peak)
SELECT cnpj_fundo, min(day_before) AS peak_date, max(peak) AS peak_quote,
    first(dt_comptc ORDER BY vl_quota, dt_comptc) AS trough_date, min(vl_quota) AS trough_quote,
    count(*) AS n_reports, {percent_change("min(vl_quota)", "max(peak)", 5, 2)} AS depth_pct,
    last(day_after ORDER BY dt_comptc) AS recovery_date
FROM runs GROUP BY cnpj_fundo, run
"""

_MONTHLY = f"""{QUOTES},
closes AS (
    SELECT cnpj_fundo, date_trunc('month', dt_comptc)::DATE AS month_start, count(*) AS n_quotes,
        max(dt_comptc) AS close_date, arg_max(vl_quota, dt_comptc) AS close_quote
    FROM quotes GROUP BY ALL
),
monthly AS (
    SELECT a.*, {percent_change("a.close_quote", "b.close_quote", 28, 4)} AS return_pct,
        {percent_change("a.close_quote", "opening", 28, 4)} AS cumulative_pct
    FROM closes a
    JOIN (SELECT cnpj_fundo, arg_min(vl_quota, dt_comptc) AS opening FROM quotes GROUP BY 1)
        USING (cnpj_fundo)
    LEFT JOIN closes b
        ON b.cnpj_fundo = a.cnpj_fundo AND b.month_start = a.month_start - INTERVAL 1 MONTH
)"""

MONTHLY_FUND_RETURNS = f"WITH {_MONTHLY} SELECT * FROM monthly"

CLASS_LEAGUE_TABLE = f"""
WITH {_MONTHLY}, {CURRENT_FUNDS}
SELECT {CLASS} AS classe, month_start,
    row_number() OVER (league ORDER BY return_pct DESC, cnpj_fundo)::INT AS place,
    cnpj_fundo, denom_social, return_pct, count(*) OVER league AS n_ranked
FROM monthly JOIN current_funds USING (cnpj_fundo)
WHERE return_pct IS NOT NULL
WINDOW league AS (PARTITION BY {CLASS}, month_start)
QUALIFY place <= 10
"""

_LOOKBACK_DAYS = ("30", "90", "365")
_BASE_QUOTE = (
    "arg_max(b.vl_quota, b.dt_comptc) FILTER (b.dt_comptc <= a.dt_comptc - @) AS base_@"
)

FUND_FACT_SHEET = f"""
WITH {QUOTES}, {CURRENT_FUNDS},
sheets AS (
    SELECT cnpj_fundo, a.dt_comptc AS last_date, a.vl_quota, a.vl_patrim_liq, a.nr_cotst,
        max(b.vl_quota) AS peak, {expand_template(_BASE_QUOTE, _LOOKBACK_DAYS)}
    FROM (FROM quotes QUALIFY row_number() OVER ({BY_DATE} DESC) = 1) a
    JOIN quotes b USING (cnpj_fundo)
    GROUP BY ALL
)
SELECT cnpj_fundo, denom_social, last_date, vl_quota, vl_patrim_liq, nr_cotst,
    {expand_template(percent_change("vl_quota", "base_@", 28, 4) + " AS return_@d_pct", _LOOKBACK_DAYS)},
    {percent_change("vl_quota", "peak", 5, 2)} AS drawdown_pct
FROM sheets LEFT JOIN current_funds USING (cnpj_fundo)
"""

ROLLING_VOLATILITY = f"""
WITH {RETURNS}
SELECT cnpj_fundo, dt_comptc, daily_return,
    CASE WHEN count(*) OVER recent = 21 THEN stddev_samp(daily_return) OVER recent * sqrt(252) END
        AS volatility_21,
    sqrt(252 * list_reduce(
        list(daily_return ^ 2) OVER ({BY_DATE}), lambda v, square: 0.94 * v + 0.06 * square
    )) AS weighted_volatility
FROM kept_returns WINDOW recent AS ({BY_DATE} ROWS 20 PRECEDING)
"""

FUND_RISK_PROFILE = f"""
WITH {RETURNS},
profiles AS (
    SELECT cnpj_fundo, count(*) AS n_returns, avg(daily_return) * 252 AS annual_return,
        stddev_samp(daily_return) * sqrt(252) AS annual_volatility,
        count(DISTINCT daily_return) > 1 AS varies,
        list(daily_return ORDER BY daily_return)[:(count(*) + 19) // 20] AS worst
    FROM kept_returns GROUP BY 1 HAVING count(*) >= 20
)
SELECT * EXCLUDE (varies, worst),
    CASE WHEN varies THEN annual_return / annual_volatility END AS reward_to_risk,
    worst[-1] AS value_at_risk, list_avg(worst) AS expected_shortfall
FROM profiles
"""

QUOTE_OUTLIERS = f"""
WITH {RETURNS},
usual AS (
    SELECT cnpj_fundo, median(daily_return) AS centre, mad(daily_return) AS spread
    FROM all_returns GROUP BY 1 HAVING count(*) >= 20 AND spread > 0
)
SELECT cnpj_fundo, dt_comptc, vl_quota, daily_return, (daily_return - centre) / spread AS score
FROM all_returns JOIN usual USING (cnpj_fundo) WHERE abs(score) > 10
"""

_RETURNS_WITH_CLASS = f"""{RETURNS}, {CURRENT_FUNDS},
classed AS (
    SELECT kept_returns.*, {CLASS} AS classe
    FROM kept_returns LEFT JOIN current_funds USING (cnpj_fundo)
)"""

CLASS_RETURN_INDEX = f"""
WITH {_RETURNS_WITH_CLASS}
SELECT *,
    100 * product(1 + class_return) OVER (PARTITION BY classe ORDER BY dt_comptc) AS index_level
FROM (
    SELECT classe, dt_comptc, count(*) AS n_funds, sum(previous_assets) AS weight_sum,
        sum(daily_return * previous_assets) / sum(previous_assets) AS class_return
    FROM classed WHERE previous_assets > 0 GROUP BY ALL
)
"""

FUND_BETA_TO_CLASS = f"""
WITH {_RETURNS_WITH_CLASS},
paired AS (
    SELECT cnpj_fundo, classe, daily_return AS y, avg(daily_return) OVER peers AS x
    FROM classed WINDOW peers AS (PARTITION BY classe, dt_comptc) QUALIFY count(*) OVER peers >= 2
)
SELECT cnpj_fundo, classe, count(*) AS n_days,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS beta,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS alpha,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM paired GROUP BY 1, 2 HAVING count(*) >= 30
"""

CORRELATED_SIBLING_FUNDS = f"""
WITH {RETURNS}, {CURRENT_FUNDS},
managed AS (
    SELECT gestor, cnpj_fundo, dt_comptc, daily_return AS r
    FROM kept_returns JOIN current_funds USING (cnpj_fundo) WHERE gestor <> 'NÃO INFORMADO'
)
SELECT gestor, a.cnpj_fundo AS fund_a, b.cnpj_fundo AS fund_b, count(*) AS n_days,
    corr(a.r, b.r) AS correlation
FROM managed a JOIN managed b USING (gestor, dt_comptc)
WHERE a.cnpj_fundo < b.cnpj_fundo
GROUP BY 1, 2, 3
HAVING n_days >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r) AND correlation >= 0.9
"""

FLOW_ROLLUP_BY_CALENDAR = f"""
WITH {DAILY}, {CURRENT_FUNDS},
dated AS (
    SELECT daily.*, {CLASS} AS classe, year AS y, quarter AS q, month AS m
    FROM daily
    JOIN (SELECT DISTINCT ON (full_date) * FROM dim_date ORDER BY date_id) ON full_date = dt_comptc
    LEFT JOIN current_funds USING (cnpj_fundo)
)
SELECT classe,
    CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
        ELSE 'all' END AS grain,
    coalesce(y, 0) AS year, coalesce(q, 0) AS quarter, coalesce(m, 0) AS month,
    count(*) AS n_reports, count(DISTINCT cnpj_fundo) AS n_funds,
    coalesce(sum(captc_dia), 0) AS inflow, coalesce(sum(resg_dia), 0) AS redemptions,
    coalesce(sum(capt_liquida_dia), 0) AS net_flow
FROM dated GROUP BY classe, ROLLUP (y, q, m)
"""

SEVEN_DAY_FLOW_AVERAGE = f"""
WITH {DAILY}
SELECT *, {ratio("flow_sum", "n_flows", 18, 2)} AS flow_average
FROM (
    SELECT cnpj_fundo, dt_comptc, count(capt_liquida_dia) OVER week AS n_flows,
        sum(capt_liquida_dia) OVER week AS flow_sum
    FROM daily WINDOW week AS ({BY_DATE} RANGE INTERVAL 6 DAYS PRECEDING)
)
"""

REDEMPTION_STREAKS = f"""
WITH {DAILY},
numbered AS (
    SELECT *, row_number() OVER w AS nth, lag(vl_patrim_liq) OVER w AS assets,
        count(*) OVER (PARTITION BY cnpj_fundo) AS n
    FROM daily WINDOW w AS ({BY_DATE})
),
streaks AS (
    SELECT cnpj_fundo, min(dt_comptc) AS start_date, max(dt_comptc) AS end_date,
        count(*) AS n_reports, sum(capt_liquida_dia) AS net_flow,
        first(assets ORDER BY dt_comptc) AS assets_before, max(nth) = max(n) AS ongoing
    FROM (
        SELECT *, nth - row_number() OVER ({BY_DATE}) AS run
        FROM numbered WHERE capt_liquida_dia < 0
    )
    GROUP BY cnpj_fundo, run HAVING count(*) >= 5
)
SELECT * EXCLUDE (ongoing),
    CASE WHEN assets_before > 0 THEN {ratio("-net_flow * 100", "assets_before", 28, 2)} END
        AS outflow_pct,
    ongoing
FROM streaks
"""

NET_ASSET_BREAKS = f"""
WITH {DAILY}
SELECT a.cnpj_fundo, a.dt_comptc, b.dt_comptc AS previous_date, a.vl_patrim_liq,
    b.vl_patrim_liq::DOUBLE * a.vl_quota / b.vl_quota + a.capt_liquida_dia AS expected_assets,
    a.vl_patrim_liq - expected_assets AS difference
FROM daily a ASOF JOIN daily b ON a.cnpj_fundo = b.cnpj_fundo AND a.dt_comptc > b.dt_comptc
WHERE a.vl_quota > 0 AND a.vl_patrim_liq > 0 AND b.vl_quota > 0 AND b.vl_patrim_liq > 0
    AND abs(difference) > 0.05 * b.vl_patrim_liq::DOUBLE
"""

FILLED_DAILY_POSITIONS = f"""
WITH {DAILY},
grid AS (
    SELECT DISTINCT cnpj_fundo, full_date
    FROM (SELECT cnpj_fundo, min(dt_comptc) AS born, max(dt_comptc) AS gone FROM daily GROUP BY 1)
    JOIN dim_date ON full_date BETWEEN born AND gone AND isodow(full_date) <= 5
)
SELECT g.cnpj_fundo, full_date, d.informe_id IS NOT NULL AS reported, q.vl_quota,
    q.dt_comptc AS quote_date, a.vl_patrim_liq
FROM grid g
LEFT JOIN daily d ON d.cnpj_fundo = g.cnpj_fundo AND d.dt_comptc = full_date
ASOF LEFT JOIN (FROM daily WHERE vl_quota <> 0) q
    ON q.cnpj_fundo = g.cnpj_fundo AND full_date >= q.dt_comptc
ASOF LEFT JOIN (FROM daily WHERE vl_patrim_liq <> 0) a
    ON a.cnpj_fundo = g.cnpj_fundo AND full_date >= a.dt_comptc
"""

REPORTING_GAPS = """
WITH reports AS (
    SELECT DISTINCT cnpj_fundo, dt_comptc AS day FROM fact_informe_diario
    WHERE isodow(dt_comptc) <= 5
),
days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS nth, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT DISTINCT day FROM reports)
),
missed AS (
    SELECT *, nth - row_number() OVER (PARTITION BY cnpj_fundo ORDER BY day) AS run
    FROM (SELECT cnpj_fundo, min(day) AS born FROM reports GROUP BY 1)
    JOIN days ON day > born
    ANTI JOIN reports USING (cnpj_fundo, day)
)
SELECT cnpj_fundo, min(day) AS first_missing, max(day) AS last_missing, count(*) AS n_days,
    last(next_day ORDER BY day) AS resumed_on
FROM missed GROUP BY cnpj_fundo, run
"""

REPORTS_WITH_VERSION_IN_FORCE = """
SELECT informe_id, f.cnpj_fundo, dt_comptc, fund_sk, denom_social, classe, admin, gestor
FROM fact_informe_diario f
LEFT JOIN dim_fund d ON d.cnpj_fundo = f.cnpj_fundo AND valid_from <= dt_comptc
    AND coalesce(valid_to, 'infinity') > dt_comptc
QUALIFY row_number() OVER (PARTITION BY informe_id ORDER BY valid_from DESC, fund_sk DESC) = 1
"""

_LAST_POSITIONS = f"""{DAILY},
month_ends AS (
    SELECT informe_id, date_trunc('month', dt_comptc)::DATE AS month_start, vl_patrim_liq
    FROM daily WHERE vl_patrim_liq > 0
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, month_start ORDER BY dt_comptc DESC) = 1
)"""

ADMINISTRATOR_MARKET_SHARE = f"""
WITH {_LAST_POSITIONS},
held AS (
    SELECT month_start, coalesce(admin, 'NÃO INFORMADO') AS admin, count(*) AS n_funds,
        sum(vl_patrim_liq) AS net_assets
    FROM month_ends JOIN ({REPORTS_WITH_VERSION_IN_FORCE}) USING (informe_id) GROUP BY 1, 2
)
SELECT * EXCLUDE (market), {ratio("net_assets * 100", "market", 7, 4)} AS share_pct,
    rank() OVER (PARTITION BY month_start ORDER BY net_assets DESC)::INT AS place
FROM (SELECT *, sum(net_assets) OVER (PARTITION BY month_start) AS market FROM held)
"""

_CUBE_DIMENSIONS = ("sg_uf", "tp_fundo", "publico_alvo")

ASSETS_CUBE = f"""
WITH {DAILY}, {CURRENT_FUNDS},
funds AS (
    SELECT {expand_template("coalesce(@, 'NÃO INFORMADO') AS by_@", _CUBE_DIMENSIONS)},
        informe_id, vl_patrim_liq, nr_cotst
    FROM current_funds
    LEFT JOIN (FROM daily QUALIFY row_number() OVER ({BY_DATE} DESC) = 1) USING (cnpj_fundo)
)
SELECT grouping({expand_template("by_@", _CUBE_DIMENSIONS)})::INT AS rolled_up,
    {expand_template("coalesce(by_@, '(all)') AS @", _CUBE_DIMENSIONS)},
    count(*) AS n_funds, count(informe_id) AS n_reporting,
    coalesce(sum(vl_patrim_liq), 0) AS net_assets, coalesce(sum(nr_cotst), 0)::BIGINT AS holders
FROM funds GROUP BY CUBE ({expand_template("by_@", _CUBE_DIMENSIONS)}) HAVING count(*) > 0
"""

MANAGER_CHANGE_FLOWS = f"""
WITH {DAILY},
changes AS (
    SELECT fund_sk, cnpj_fundo, valid_from AS change_date,
        lag(gestor) OVER (PARTITION BY cnpj_fundo ORDER BY valid_from, fund_sk) AS old_gestor,
        gestor AS new_gestor
    FROM dim_fund
    QUALIFY old_gestor <> new_gestor AND 'NÃO INFORMADO' NOT IN (old_gestor, new_gestor)
),
around AS (
    SELECT changes.*, capt_liquida_dia AS flow, dt_comptc - change_date AS days
    FROM changes LEFT JOIN daily USING (cnpj_fundo)
)
SELECT * EXCLUDE (flow, days),
    count(*) FILTER (days BETWEEN -30 AND -1) AS n_before,
    coalesce(sum(flow) FILTER (days BETWEEN -30 AND -1), 0) AS flow_before,
    count(*) FILTER (days BETWEEN 0 AND 29) AS n_after,
    coalesce(sum(flow) FILTER (days BETWEEN 0 AND 29), 0) AS flow_after
FROM around GROUP BY ALL
"""

MANAGER_GROUPS = """
WITH RECURSIVE mandates AS (
    SELECT DISTINCT cnpj_fundo, gestor FROM dim_fund WHERE gestor <> 'NÃO INFORMADO'
),
links AS (
    SELECT DISTINCT a.gestor, b.gestor AS other FROM mandates a JOIN mandates b USING (cnpj_fundo)
),
reach AS (
    SELECT * FROM links
    UNION SELECT reach.gestor, links.other FROM reach JOIN links ON links.gestor = reach.other
)
SELECT reach.gestor, min(other) AS group_name, count(DISTINCT other) AS n_managers,
    count(DISTINCT cnpj_fundo) AS n_funds
FROM reach JOIN mandates ON mandates.gestor = other GROUP BY 1
"""

FROZEN_QUOTES = f"""
WITH {QUOTES},
runs AS (
    SELECT *, lead(vl_quota) OVER ({BY_DATE}) AS next_quote,
        row_number() OVER ({BY_DATE})
            - row_number() OVER (PARTITION BY cnpj_fundo, vl_quota ORDER BY dt_comptc) AS run
    FROM quotes
)
SELECT cnpj_fundo, vl_quota, min(dt_comptc) AS start_date, max(dt_comptc) AS end_date,
    count(*) AS n_reports, coalesce(sum(capt_liquida_dia), 0) AS net_flow,
    {percent_change("last(next_quote ORDER BY dt_comptc)", "vl_quota", 28, 4)} AS catch_up_pct
FROM runs GROUP BY cnpj_fundo, vl_quota, run HAVING count(*) >= 5
"""

MISPLACED_DECIMAL_QUOTES = f"""
WITH {QUOTES},
neighbours AS (
    SELECT *,
        list_sort(list(vl_quota) OVER ({BY_DATE} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)) AS near
    FROM quotes
)
SELECT informe_id, cnpj_fundo, dt_comptc, vl_quota, near[len(near) // 2 + 1] AS usual_quote,
    round(log10(vl_quota / usual_quote))::INT AS power, vl_quota / 10 ** power AS repaired_quote
FROM neighbours
WHERE len(near) > 2 AND power <> 0 AND abs(repaired_quote / usual_quote - 1) <= 0.2
"""

_MONTH_ENDS = f"""{DAILY}, {CURRENT_FUNDS},
month_ends AS (
    SELECT cnpj_fundo, {CLASS} AS classe, date_trunc('month', dt_comptc)::DATE AS month_start,
        arg_max(vl_patrim_liq, dt_comptc) FILTER (vl_patrim_liq > 0) AS assets,
        arg_max(vl_quota, dt_comptc) FILTER (vl_quota > 0) AS quote,
        coalesce(sum(capt_liquida_dia), 0) AS flow
    FROM daily LEFT JOIN current_funds USING (cnpj_fundo) GROUP BY 1, 2, 3
),
carried_over AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM month_ends
)"""

CLASS_ASSET_BRIDGE = f"""
WITH {_MONTH_ENDS}
SELECT classe, month_start, count(b.assets) AS n_funds,
    coalesce(sum(a.assets), 0) AS opening,
    coalesce(sum(b.assets) FILTER (a.assets IS NULL), 0) AS entered,
    coalesce(sum(a.assets) FILTER (b.assets IS NULL), 0) AS departed,
    coalesce(sum(b.flow) FILTER (a.assets > 0 AND b.assets > 0), 0) AS net_flow,
    coalesce(sum(b.assets), 0) - opening - entered + departed - net_flow AS performance,
    coalesce(sum(b.assets), 0) AS closing
FROM carried_over a FULL JOIN month_ends b USING (cnpj_fundo, classe, month_start)
GROUP BY classe, month_start
HAVING opening + closing > 0 AND month_start <= (SELECT max(dt_comptc) FROM fact_informe_diario)
"""

PERFORMANCE_PERSISTENCE = f"""
WITH {_MONTH_ENDS},
returns AS (
    SELECT b.*, {percent_change("b.quote", "a.quote", 28, 4)} AS return_pct
    FROM carried_over a JOIN month_ends b USING (cnpj_fundo, month_start)
),
ranked AS (
    SELECT *, count(*) OVER league AS n,
        (1 + 4 * (rank() OVER (league ORDER BY return_pct DESC) - 1) // n)::INT AS quartile
    FROM returns WHERE return_pct IS NOT NULL
    WINDOW league AS (PARTITION BY classe, month_start) QUALIFY n >= 4
)
SELECT a.classe, a.quartile, count(*) AS n_cases,
    {expand_template("count(*) FILTER (b.quartile = @) AS n_to_@", "1234")},
    {ratio("100 * sum(b.flow) FILTER (a.assets > 0)", "sum(a.assets)", 28, 4)} AS next_flow_pct
FROM ranked a
JOIN ranked b ON b.cnpj_fundo = a.cnpj_fundo AND b.month_start = a.month_start + INTERVAL 1 MONTH
GROUP BY 1, 2
"""

REDEMPTION_STRESS = f"""
WITH {DAILY},
periods AS (
    SELECT a.cnpj_fundo, a.dt_comptc, a.vl_patrim_liq, sum(b.capt_liquida_dia) AS net_flow
    FROM daily a LEFT JOIN daily b ON b.cnpj_fundo = a.cnpj_fundo
        AND b.dt_comptc > a.dt_comptc AND b.dt_comptc <= a.dt_comptc + 30
    WHERE a.vl_patrim_liq > 0 GROUP BY ALL
),
shares AS (
    SELECT *, -net_flow / vl_patrim_liq AS outflow_share,
        first_value(vl_patrim_liq) OVER ({BY_DATE} DESC) AS latest_assets
    FROM periods
)
SELECT *, outflow_share * latest_assets AS stressed_outflow
FROM shares WHERE net_flow < 0
QUALIFY row_number() OVER (PARTITION BY cnpj_fundo ORDER BY outflow_share DESC, dt_comptc) = 1
"""

VALUE_AT_RISK_BACKTEST = f"""
WITH days AS (
    SELECT cnpj_fundo,
        daily_return < -1.6448536269514722 * lag(weighted_volatility) OVER w / sqrt(252) AS breach
    FROM ({ROLLING_VOLATILITY}) WINDOW w AS ({BY_DATE}) QUALIFY row_number() OVER w > 21
),
tested AS (
    SELECT cnpj_fundo, count(*) AS n_days, count(*) FILTER (breach) AS n_breaches,
        n_days / 20 AS n_expected,
        2 * n_breaches * ln(greatest(n_breaches, 1) / n_expected)
            + 2 * (n_days - n_breaches) * ln(greatest(n_days - n_breaches, 1) / (19 * n_expected))
            AS likelihood_ratio
    FROM days GROUP BY 1
)
SELECT *, CASE WHEN likelihood_ratio <= 3.841 THEN 'sound'
    WHEN n_breaches > n_expected THEN 'understated' ELSE 'overstated' END AS verdict
FROM tested
"""

FUND_SURVIVAL = f"""
WITH {CURRENT_FUNDS},
attendance AS (
    SELECT dt_comptc, count(DISTINCT cnpj_fundo) AS n FROM fact_informe_diario GROUP BY 1
),
attended AS (
    SELECT max(dt_comptc) AS today FROM attendance, (SELECT max(n) AS most FROM attendance)
    WHERE n >= least(2, most) AND 50 * n >= most
),
lifetimes AS (
    SELECT {CLASS} AS class, (least(max(dt_comptc), today) - min(dt_comptc))::INT AS n_days,
        today - max(dt_comptc) AS silence
    FROM fact_informe_diario LEFT JOIN current_funds USING (cnpj_fundo), attended
    GROUP BY cnpj_fundo, class, today
),
stops AS (
    SELECT class, n_days, count(*) AS n_stopped FROM lifetimes WHERE silence > 30 GROUP BY ALL
),
risks AS (
    SELECT class AS classe, n_days,
        (SELECT count(*) FROM lifetimes l WHERE l.class = s.class AND l.n_days >= s.n_days)
            AS n_at_risk,
        n_stopped
    FROM stops s
)
SELECT *,
    product(1 - n_stopped / n_at_risk) OVER (PARTITION BY classe ORDER BY n_days) AS surviving_share
FROM risks
"""

MANAGER_CONCENTRATION = f"""
WITH {_LAST_POSITIONS},
held AS (
    SELECT {CLASS} AS class, month_start, gestor, sum(vl_patrim_liq) AS assets,
        assets / sum(assets) OVER (PARTITION BY class, month_start) AS share
    FROM month_ends JOIN ({REPORTS_WITH_VERSION_IN_FORCE}) USING (informe_id)
    WHERE gestor <> 'NÃO INFORMADO' GROUP BY 1, 2, 3
)
SELECT class AS classe, month_start, count(*) AS n_managers, sum(assets) AS net_assets,
    sum(share * share) AS herfindahl, first(gestor ORDER BY assets DESC, gestor) AS leader,
    max(share) AS leader_share
FROM held GROUP BY 1, 2
"""
