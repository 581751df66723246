"""Aggregate the subclasses that an umbrella fund files under a single key.

Standard cleaning deduplicates by fund, date and file, which keeps only the first subclass of an
umbrella fund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import null_if_token
from fundlake.operators.dedup import keep_last
from fundlake.plans.cleaning import parse_daily_keys, parse_measures
from fundlake.schemas import (
    REPORT_DATE,
    FILE_NAME,
    REPORTED_MEASURES,
    FUND,
    MEASURES,
    NET_ASSETS,
    SHARE_PRICE,
    ROW_ID,
)

SUBCLASS = "id_subclasse"
SUMMED_MEASURES = tuple(name for name in MEASURES if name != SHARE_PRICE)


def consolidate(raw_df: DataFrame) -> DataFrame:
    """Return one row per fund and date, with measures summed across subclasses.

    Each subclass is deduplicated to the first record of its latest delivery; records with a null
    subclass form one group. ``blended_quote`` is net assets per share across the subclasses with
    positive net assets and share price.
    """
    order_cols = ["landed_at", FILE_NAME, "earliness"]
    records = (
        parse_daily_keys(raw_df)
        .withColumns(
            {
                SUBCLASS: null_if_token(F.col(SUBCLASS)),
                "earliness": F.bitwise_not(ROW_ID),
            }
        )
        .select(
            FUND, REPORT_DATE, SUBCLASS, *REPORTED_MEASURES, *order_cols, "is_valid"
        )
    )
    assets = F.col(NET_ASSETS).cast("double")
    share_price = F.col(SHARE_PRICE).cast("double")
    priced_assets = F.when((assets > 0) & (share_price > 0), assets)
    shares = F.try_divide(priced_assets, share_price)
    return (
        parse_measures(
            keep_last(records, [FUND, REPORT_DATE, SUBCLASS], order_cols).where(
                "is_valid"
            )
        )
        .groupBy(FUND, REPORT_DATE)
        .agg(
            F.count("*").alias("n_subclasses"),
            *(F.sum(name).alias(name) for name in SUMMED_MEASURES),
            (F.sum(priced_assets) / F.sum(shares)).alias("blended_quote"),
        )
    )
