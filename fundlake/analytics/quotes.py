"""Data quality checks for quotes: stale prices and misplaced decimal points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    fund_date_window,
    get_daily_quotes,
    cumulative_window,
)
from fundlake.functions.finance import return_pct
from fundlake.schemas import (
    REPORT_DATE,
    FUND,
    MONEY_TOTAL,
    NET_FLOW,
    SHARE_PRICE,
    REPORT_ID,
)

# Number of reports on each side of a quote in the centered rolling median window.
NEIGHBOURS = 3
# Maximum relative deviation from the rolling median after correcting the decimal point.
SHIFT_TOLERANCE = 0.2


def find_stale_quotes(facts: DataFrame, min_reports: int = 5) -> DataFrame:
    """Find runs of reports with an unchanged quote, with their net flow and the subsequent return.

    Investors who trade at a stale price gain or lose that return, ``catch_up_pct``, with the
    opposite effect on other investors. It is null while the quote is still stale.

    Nearly every report starts a new run, so grouping by run would hold them all in memory. Instead,
    each run's totals are derived from the fund's running totals at the run's last report.
    """
    quote = F.col(SHARE_PRICE)
    next_quote = F.col("next_quote")
    is_run_start = F.col("starts")
    is_run_end = ~quote.eqNullSafe(next_quote)
    flagged_quotes = get_daily_quotes(facts, NET_FLOW).withColumns(
        {
            "starts": ~quote.eqNullSafe(F.lag(SHARE_PRICE).over(fund_date_window())),
            "next_quote": F.lead(SHARE_PRICE).over(fund_date_window()),
        }
    )
    if min_reports > 1:
        flagged_quotes = flagged_quotes.where(~(is_run_start & is_run_end))

    flow = F.zeroifnull(NET_FLOW)
    running_count = F.col("n_so_far")
    running_flow = F.col("flow_so_far")
    running_totals = {
        "n_so_far": F.count("*").over(cumulative_window()),
        "flow_so_far": F.sum(flow).over(cumulative_window()),
    }
    run_baseline = F.struct(
        REPORT_DATE, (running_count - 1).alias("n"), (running_flow - flow).alias("flow")
    )
    return (
        flagged_quotes.withColumns(running_totals)
        .withColumn(
            "opening",
            F.last(F.when(is_run_start, run_baseline), ignorenulls=True).over(
                cumulative_window()
            ),
        )
        .where(is_run_end)
        .select(
            FUND,
            SHARE_PRICE,
            F.col("opening")[REPORT_DATE].alias("start_date"),
            F.col(REPORT_DATE).alias("end_date"),
            (running_count - F.col("opening.n")).alias("n_reports"),
            (running_flow - F.col("opening.flow")).cast(MONEY_TOTAL).alias("net_flow"),
            return_pct(next_quote, quote).alias("catch_up_pct"),
        )
        .where(F.col("n_reports") >= min_reports)
    )


def find_misplaced_decimals(facts: DataFrame) -> DataFrame:
    """Find quotes that are close to the rolling median only after dividing by ``10 ** power``.

    One such quote corrupts two returns and, if it is too high, all of the fund's later drawdowns.
    """
    window_quotes = F.collect_list(SHARE_PRICE).over(
        fund_date_window().rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    )
    quote = F.col(SHARE_PRICE).cast("double")
    median_quote = F.col("usual_quote")
    power = F.col("power")
    return (
        get_daily_quotes(facts)
        .withColumn("around", F.sort_array(window_quotes))
        .where(F.size("around") > 2)
        .withColumn("usual_quote", F.get("around", F.shiftright(F.size("around"), 1)))
        .withColumn("power", F.rint(F.log10(quote / median_quote)).cast("int"))
        .withColumn("repaired_quote", quote / F.pow(F.lit(10), power))
        .where(
            (power != 0)
            & (F.abs(F.col("repaired_quote") / median_quote - 1) <= SHIFT_TOLERANCE)
        )
        .select(
            REPORT_ID,
            FUND,
            REPORT_DATE,
            SHARE_PRICE,
            median_quote,
            power,
            "repaired_quote",
        )
    )
