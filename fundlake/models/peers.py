"""Fund peer-group clustering and fund class prediction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.analytics.history import (
    DAILY_RETURN,
    get_current_funds,
    get_daily_quotes,
    compute_plausible_returns,
    fund_window,
)
from fundlake.functions.numbers import has_multiple_values
from fundlake.models.training import build_feature_vector, fit_deterministically
from fundlake.schemas import (
    FUND_CLASS,
    REPORT_DATE,
    FUND,
    FUND_TYPE,
    FUND_NAME,
    NOT_INFORMED,
)
from fundlake.session import materialize

MIN_DAYS = 20
SEED = 11
# Funds whose key ends in one of these digits form the classifier's test set.
TEST_SPLIT_DIGITS = ("0", "1", "2")
NUM_HASH_FEATURES = 1 << 12


def cluster_peer_groups(facts: DataFrame, n_groups: int = 6) -> DataFrame:
    """Cluster funds with k-means on their standardised mean return, volatility and loss share."""
    features = {
        "mean_return": F.avg(DAILY_RETURN),
        "volatility": F.stddev_samp(DAILY_RETURN),
        "loss_share": F.avg((F.col(DAILY_RETURN) < 0).cast("double")),
    }
    fund_stats = (
        compute_plausible_returns(get_daily_quotes(facts))
        .groupBy(FUND)
        .agg(
            F.count("*").alias("n"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    profiles = materialize(
        fund_stats.where(F.col("n") >= MIN_DAYS).drop("n"), "profiles"
    )
    n_funds, *feature_stats = profiles.agg(
        F.count("*"),
        *(
            F.array(F.avg(name), F.when(has_multiple_values(name), F.stddev_pop(name)))
            for name in features
        ),
    ).first()
    if not any(sd for _, sd in feature_stats):
        return profiles.withColumn("peer_group", F.lit(0))

    standardised = (
        (F.col(name) - mean) / F.lit(sd)
        for name, (mean, sd) in zip(features, feature_stats)
    )
    samples = profiles.withColumn("features", build_feature_vector(standardised))
    k_means = KMeans(k=n_groups, seed=SEED, tol=0.01, predictionCol="peer_group")
    return (
        fit_deterministically(k_means, samples, n_funds, FUND)
        .transform(samples)
        .drop("features")
    )


def predict_classes(facts: DataFrame, funds: DataFrame) -> DataFrame:
    """Predict a class for every current fund that reported on at least 20 dates.

    A class is unknown if it is missing or equal to the fund type. The other funds are ``split``
    into 'train' and 'test', and only the training labels are used for fitting. The model is a
    logistic regression on the fund's name tokens, type, volatility and the class whose returns
    are most similar to its own.
    """
    is_known = (F.col(FUND_CLASS) != NOT_INFORMED) & ~F.col(FUND_CLASS).eqNullSafe(
        F.col(FUND_TYPE)
    )
    split = (
        F.when(F.col("known_class").isNull(), "unknown")
        .when(F.substring(FUND, -1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    active_funds = (
        facts.groupBy(FUND)
        .agg(F.count_distinct(REPORT_DATE).alias("n"))
        .where(F.col("n") >= MIN_DAYS)
    )
    samples = materialize(
        get_current_funds(funds, FUND_NAME, FUND_CLASS, FUND_TYPE)
        .join(active_funds, FUND, "left_semi")
        .withColumn("known_class", F.when(is_known, F.col(FUND_CLASS)))
        .withColumn("split", split)
        .withColumn("taught", F.when(F.col("split") == "train", F.col("known_class"))),
        "funds",
    )
    # Safe to collect: one row per class is smaller than the model itself.
    class_counts = dict(
        samples.where(F.col("taught").isNotNull()).groupBy("taught").count().collect()
    )
    classes = F.array(*map(F.lit, sorted(class_counts))).cast("array<string>")
    if len(class_counts) < 2:
        predictions = samples.withColumn("prediction", F.lit(0))
    else:
        labelled = samples.withColumn(
            "label", F.array_position(classes, F.col("taught")) - 1
        )
        predictions = _fit_and_predict(
            _with_tokens(labelled, facts), n_labelled=sum(class_counts.values())
        )
    predicted_class = F.get(classes, F.col("prediction").cast("int")).alias(
        "predicted_class"
    )
    return predictions.select(FUND, "split", "known_class", predicted_class)


def _fit_and_predict(samples: DataFrame, n_labelled: int) -> DataFrame:
    """Fit on the ``tokens`` of samples with a ``label``, then add a ``prediction`` to all rows."""
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
        inputCol="tokens",
        outputCol="features",
    )
    hashed = hashing_tf.transform(materialize(samples, "tokens"))
    regression = LogisticRegression(
        regParam=0.003, standardization=False, maxIter=30, tol=1e-3
    )
    train_df = hashed.where(F.col("label").isNotNull())
    return fit_deterministically(regression, train_df, n_labelled, FUND).transform(
        hashed
    )


def _with_tokens(samples: DataFrame, facts: DataFrame) -> DataFrame:
    """Add a ``tokens`` column that encodes all classifier features as strings."""
    volatility = F.stddev_pop(DAILY_RETURN).over(fund_window())
    z_score = F.try_divide(
        F.col(DAILY_RETURN) - F.avg(DAILY_RETURN).over(fund_window()), volatility
    )
    standardised_returns = materialize(
        compute_plausible_returns(get_daily_quotes(facts))
        .select(
            FUND, REPORT_DATE, volatility.alias("volatility"), z_score.alias("move")
        )
        .where(F.col("move").isNotNull())
        .join(samples.select(FUND, "taught"), FUND),
        "moves",
    )
    class_totals = materialize(
        standardised_returns.where(F.col("taught").isNotNull())
        .groupBy(REPORT_DATE, F.col("taught").alias("peer_class"))
        .agg(F.sum("move").alias("moves"), F.count("*").alias("n")),
        "class-moves",
    )
    # Leave each training fund out of its own class mean to avoid target leakage.
    is_own_class = F.col("taught").eqNullSafe(F.col("peer_class")).cast("int")
    peer_mean = F.try_divide(
        F.col("moves") - is_own_class * F.col("move"), F.col("n") - is_own_class
    )
    similarity = F.try_divide(
        F.sum(F.col("move") * peer_mean), F.sqrt(F.sum(peer_mean**2))
    )
    return_features = (
        standardised_returns.join(class_totals, REPORT_DATE)
        .groupBy(FUND, "volatility", "peer_class")
        .agg(similarity.alias("likeness"))
        .groupBy(FUND, "volatility")
        .agg(
            F.max_by("peer_class", F.struct("likeness", "peer_class")).alias(
                "moves_like"
            )
        )
    )
    categorical_features = {
        "type": F.col(FUND_TYPE),
        "volatility": F.floor(F.log2("volatility")),
        "moves like": F.col("moves_like"),
    }
    tokens = F.concat(
        F.regexp_extract_all(F.upper(FUND_NAME), F.lit(r"(\p{L}+)")),
        F.array(
            *(
                F.concat_ws(":", F.lit(name), value)
                for name, value in categorical_features.items()
            )
        ),
    )
    enriched = samples.join(return_features, FUND, "left")
    return enriched.select(*samples.columns, tokens.alias("tokens"))
