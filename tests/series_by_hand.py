"""Reference daily series computed with pandas for brute-force checks of approximate and ML jobs."""

import numpy as np
import pandas as pd

from fundlake.queries.common_sql import RETURNS
from tests.compare import run_duckdb


def query_duckdb_as_pandas(data_dir, statement):
    result = run_duckdb(data_dir, statement)
    return pd.DataFrame(
        result.fetchall(), columns=[column[0] for column in result.description]
    )


def load_plausible_returns(data_dir):
    """Load the plausible daily returns, pivoted to one row per date and one column per fund."""
    returns = query_duckdb_as_pandas(
        data_dir,
        f"WITH {RETURNS} SELECT cnpj_fundo, dt_comptc, daily_return FROM kept_returns",
    )
    return returns.pivot(index="dt_comptc", columns="cnpj_fundo", values="daily_return")


def unit_vectors(data_dir):
    """Mean-centre and L2-normalize each non-constant return series with at least 60 values."""
    returns = load_plausible_returns(data_dir)
    eligible = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)].dropna(
        how="all"
    )
    centred = (eligible - eligible.mean()).fillna(0)
    return centred / np.linalg.norm(centred, axis=0)
