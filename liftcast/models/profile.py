"""Data profiling for the label and numeric features: quantiles, drift and correlations."""

from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.numbers import round_exact, snap_to_zero
from liftcast.models.encoding import FeatureEncoding
from liftcast.models.examples import TEST, TRAIN, Examples
from liftcast.operators.ordered import OrderedGroups, so_far
from liftcast.operators.reports import (
    aggregate_each,
    explode_percentiles,
    records_to_df,
)
from liftcast.runtime import materialize
from liftcast.schemas import DOUBLE, LONG, TEXT, VARIABLES, build_struct

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_TIE_PLACES = 9
_CORRELATION_SCHEMA = build_struct(
    feature_a=TEXT, feature_b=TEXT, samples=LONG, correlation=DOUBLE
)


def feature_quantiles(features_df: DataFrame) -> DataFrame:
    """Compute each variable's approximate percentiles from mergeable sketches, with exact non-null and null counts."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    aggregates = {
        name: {
            "value_count": F.count(name),
            "null_count": F.count_if(F.isnull(name)),
            "estimate": F.percentile_approx(
                F.col(name).cast("double"), probabilities, _RANK_ACCURACY
            ),
        }
        for name in VARIABLES
    }
    quantiles_df = explode_percentiles(
        aggregate_each(features_df, "feature", aggregates), "estimate", PERCENTILES
    )
    return quantiles_df.select(
        "feature", "percentile", "value_count", "null_count", "estimate"
    )


def feature_drift(examples: Examples) -> DataFrame:
    """Compare train and test sets per variable by mean, standard deviation and Kolmogorov-Smirnov distance."""
    split_df = examples.labelled().select(
        "split", *[F.col(name).cast("double") for name in VARIABLES]
    )

    def moment_aggregates(name: str) -> dict[str, Column]:
        return {
            f"{split}_{statistic}": snap_to_zero(
                agg_func(F.when(F.col("split") == split, F.col(name)))
            )
            for statistic, agg_func in {"mean": F.avg, "stddev": F.stddev_pop}.items()
            for split in (TRAIN, TEST)
        }

    stats_df = aggregate_each(
        split_df, "feature", {name: moment_aggregates(name) for name in VARIABLES}
    )
    train, test = examples.split()
    return stats_df.join(
        _ks_distances(split_df, train.samples, test.samples), "feature", "left"
    )


def feature_correlations(train: Examples) -> DataFrame:
    """Compute the Pearson correlation for each pair of variables. It is null if either is constant."""
    correlations = _correlations(train) if train.samples else {}
    records = [
        {
            "feature_a": a,
            "feature_b": b,
            "samples": train.samples,
            "correlation": correlations.get((a, b)),
        }
        for a, b in combinations(sorted(VARIABLES), 2)
    ]
    pairs_df = records_to_df(train.rows.sparkSession, records, _CORRELATION_SCHEMA)
    return pairs_df.withColumn("correlation", snap_to_zero(F.col("correlation")))


def _ks_distances(
    split_df: DataFrame, train_samples: int, test_samples: int
) -> DataFrame:
    """Compute the exact maximum gap between the train and test empirical CDFs over each variable's distinct values."""
    counts_df = (
        split_df.unpivot("split", VARIABLES, "feature", "value")
        .groupBy("feature", round_exact(F.col("value"), _TIE_PLACES).alias("value"))
        .agg(
            *[
                F.count_if(F.col("split") == split).alias(split)
                for split in (TRAIN, TEST)
            ]
        )
    )
    cumulative = OrderedGroups.of(materialize(counts_df), ["feature"], ["value"]).scan(
        train_so_far=so_far(F.sum, TRAIN), test_so_far=so_far(F.sum, TEST)
    )
    cdf_diff = F.try_divide("train_so_far", F.lit(train_samples)) - F.try_divide(
        "test_so_far", F.lit(test_samples)
    )
    return cumulative.rows.groupBy("feature").agg(
        snap_to_zero(F.max(F.abs(cdf_diff))).alias("ks_distance")
    )


def _correlations(train: Examples) -> dict[tuple[str, str], float]:
    encoding = FeatureEncoding.fit(train)
    non_constant = sorted(filter(encoding.varies, VARIABLES))
    if len(non_constant) < 2:
        return {}
    # Standardize first, because Spark treats a very small variance as zero.
    standardized_df = train.rows.select(
        *[encoding.standardised(name).alias(name) for name in non_constant]
    )
    vectors_df = VectorAssembler(
        inputCols=non_constant, outputCol="variables"
    ).transform(standardized_df)
    matrix = Correlation.corr(vectors_df, "variables").first()[0].toArray().clip(-1, 1)
    return {
        (a, b): float(matrix[i, j])
        for (i, a), (j, b) in combinations(enumerate(non_constant), 2)
    }
