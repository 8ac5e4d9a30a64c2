"""A naive Bayes classifier that suggests muscle groups for unmapped exercise names and flags suspect rules.

The model consists only of counts, so subtracting a name's own counts gives exactly the model trained without it.
This yields a leave-one-out prediction for every mapped name in a single pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.features.muscles import MuscleRules, count_sessions_by_name
from liftcast.functions.columns import coalesce_to_zero
from liftcast.operators.joins import lookup_join
from liftcast.runtime import materialize_with_metrics

_SMOOTHING = 0.1
# Prefix stemming maps inflected and concatenated words to the same token.
_STEM_LENGTH = 4


def predict_muscle_groups(sessions_df: DataFrame, rules: MuscleRules) -> DataFrame:
    """Return each non-empty exercise name with its rule-based group and its leave-one-out predicted group."""
    groups = rules.groups()
    one_hot = [F.col("muscle_group").eqNullSafe(group).cast("int") for group in groups]

    def sum_per_group(value: Column | int) -> Column:
        return F.array(
            *[coalesce_to_zero(F.sum(indicator * value)) for indicator in one_hot]
        ).cast("array<long>")

    classified_df = rules.classify(
        count_sessions_by_name(sessions_df).where(F.col("exercise_name") != "")
    )
    tokenized_df = classified_df.withColumn(
        "tokens", _tokenize("exercise_name")
    ).withColumn("length", F.array_size("tokens"))
    names_df, totals = materialize_with_metrics(
        tokenized_df, names=sum_per_group(1), tokens=sum_per_group(F.col("length"))
    )
    tokens_df = names_df.withColumn("token", F.explode_outer("tokens")).drop("tokens")
    token_counts_df, vocabulary = materialize_with_metrics(
        tokens_df.groupBy("token").agg(
            sum_per_group(1).alias("counts"), F.count("muscle_group").alias("labelled")
        ),
        size=F.count("*"),
    )

    def log_posterior(index: int) -> Column:
        """Return a group's unnormalized log posterior, or null if no other name has that group.

        Tokens that appear in no other mapped name are ignored.
        """
        token_count = F.get("counts", index) - one_hot[index] + _SMOOTHING
        total_tokens = (
            totals["tokens"][index]
            - one_hot[index] * F.col("length")
            + _SMOOTHING * vocabulary["size"]
        )
        is_known_token = F.col("labelled") > F.isnotnull("muscle_group").cast("int")
        log_likelihood = F.sum(
            F.when(is_known_token, F.log(token_count / total_tokens))
        )
        return F.log(totals["names"][index] - one_hot[index]) + coalesce_to_zero(
            log_likelihood
        )

    scored_df = (
        lookup_join(tokens_df, token_counts_df, ["token"])
        .groupBy("exercise_name", "sessions", "muscle_group")
        .agg(
            F.array(*map(log_posterior, range(len(groups))))
            .cast("array<double>")
            .alias("scores")
        )
        .withColumn("best", F.array_max("scores"))
    )
    normalizer = F.aggregate(
        F.array_compact("scores"),
        F.lit(0.0),
        lambda acc, score: acc + F.exp(score - F.col("best")),
    )
    best_index = F.array_position("scores", F.col("best")).cast("int") - 1
    return scored_df.select(
        "exercise_name",
        "sessions",
        F.col("muscle_group").alias("rule_group"),
        F.get(F.lit(groups).cast("array<string>"), best_index).alias("predicted_group"),
        F.try_divide(F.lit(1.0), normalizer).alias("confidence"),
    )


def _tokenize(col_name: str) -> Column:
    """Return the distinct words, stems and bigrams of a text column."""
    text = F.regexp_replace(F.lower(col_name), r"[^\p{L}\p{M}]+", " ")
    patterns = [r"(\S+)", rf"(?<!\S)(\S{{{_STEM_LENGTH}}})", r"(?<!\S)(?=(\S+ \S+))"]
    return F.array_distinct(
        F.concat(*[F.regexp_extract_all(text, F.lit(pattern)) for pattern in patterns])
    )
