"""Quality filtering on document statistics: two fixed rules, then boosted trees for documents that pass them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_zero
from liftcast.llm.boosting import BoostedTrees, BoostingParams
from liftcast.llm.execution import apply_row_udf, to_utf8_bytes, with_struct_fields
from liftcast.llm.sampling import stratified_sample
from liftcast.llm.text_statistics import RATIO_FEATURES, STATISTICS_SCHEMA, measure

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SAMPLE_SIZE = 30_000

# All else being equal, the score is non-decreasing (1) or non-increasing (-1) in these features. Others are unconstrained.
MONOTONE_CONSTRAINTS = {
    "letters": 1,
    "distinct": 1,
    "echoes": -1,
    "repeats": -1,
    "duplicate_lines": -1,
    "separators": -1,
    "symbols": -1,
    "symbol_chars": -1,
    "exclamations": -1,
    "capitals": -1,
}
FEATURES = ["n_words", *RATIO_FEATURES]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``TextStatistics`` columns, computed on the full text. Null text has zero words."""
    return with_struct_fields(
        docs, apply_row_udf(lambda: measure, STATISTICS_SCHEMA, to_utf8_bytes())
    )


def fit_trees(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train boosted trees to predict ``quality`` (0 or 1) on at most ``sample_size`` labelled documents.

    Labels with a null value or no matching document are ignored. If none remain, the model accepts every document.
    """
    labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(stratified_sample(labels, sample_size)), "doc_id"
    )
    examples = sorted(
        with_statistics(labelled_docs)
        .select(_features().alias("features"), "quality")
        .take(sample_size)
    )
    return BoostedTrees.fit(
        np.array([row.features for row in examples]).reshape(-1, len(FEATURES)),
        np.array([row.quality > 0 for row in examples], float),
        np.array([MONOTONE_CONSTRAINTS.get(name, 0) for name in FEATURES]),
        params,
    )


def apply_quality_rules(
    docs: DataFrame, trees: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Add or overwrite the statistics columns, ``base_failed``, the model's ``quality_score`` and ``kept``.

    A document fails the base rules if it has fewer than 20 words (including null and empty text) or more than 30% of
    its words are in repeated n-grams. It is kept if it passes both rules and scores at least ``threshold``. Each row
    is evaluated independently, including duplicate rows and rows with nulls in other columns. Empty input returns an
    empty DataFrame.
    """

    @F.arrow_udf("quality_score double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = trees.probabilities(
                batch.flatten().to_numpy().reshape(-1, len(FEATURES))
            )
            yield pa.StructArray.from_arrays([scores], ["quality_score"])

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = with_struct_fields(with_statistics(docs), score(_features()))
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("quality_score") >= threshold),
        }
    )


def _features() -> Column:
    return F.array(
        F.col("n_words").cast("double"),
        *(coalesce_to_zero(F.try_divide(*ratio)) for ratio in RATIO_FEATURES.values()),
    )
