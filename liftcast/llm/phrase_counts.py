"""Compute exact counts of target phrases in a corpus without shuffling all its other phrases.

Tasks count only phrases that pass a Bloom filter of the targets, and a semi join removes the false positives. The
filter size is bounded, so phrase sets that exceed its capacity are counted in multiple scans.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.llm.bloom import BloomFilter
from liftcast.llm.execution import Batches, map_arrow_batches
from liftcast.llm.pii_patterns import CONTEXT_WORDS, plain
from liftcast.llm.words import Words
from liftcast.runtime import materialize_with_metrics

# The capacity of a 32 MiB Bloom filter.
PHRASES_PER_SCAN = 2**23


def count_phrase_occurrences(
    phrases: DataFrame, texts: DataFrame, phrases_per_scan: int = PHRASES_PER_SCAN
) -> DataFrame:
    """Count each phrase in the binary ``text`` column, after normalising the text with ``plain``.

    Returns ``words`` and the occurrence count ``uses`` for each phrase that occurs at least once.
    """
    phrases, metrics = materialize_with_metrics(
        phrases.select("words").distinct(), count=F.count("*")
    )
    hashes = map_arrow_batches(phrases, _hash_phrases, "hash bigint")
    num_scans = max(math.ceil(metrics["count"] / phrases_per_scan), 1)

    def run_scan(scan_index: int) -> DataFrame:
        scan_hashes = hashes.where(
            F.pmod(F.xxhash64("hash"), F.lit(num_scans)) == scan_index
        )
        bloom_filter = BloomFilter.of(scan_hashes, metrics["count"] // num_scans)
        return map_arrow_batches(
            texts.select("text"),
            partial(passing_phrases, bloom_filter),
            "words binary, uses bigint",
        )

    partial_counts = reduce(DataFrame.union, map(run_scan, range(num_scans)))
    return (
        partial_counts.groupBy("words")
        .agg(F.sum("uses").alias("uses"))
        .join(phrases, "words", "left_semi")
    )


def passing_phrases(wanted: BloomFilter, batches: Batches) -> Batches:
    """For each batch of texts, yield the counts of the phrases that pass the Bloom filter ``wanted``."""
    for batch in batches:
        words = Words.of(
            pa.array(map(plain, batch["text"].to_pylist()), pa.large_binary())
        )
        for ngram_size in range(1, CONTEXT_WORDS + 1):
            starts = words.starts(ngram_size)
            candidate_starts = starts[wanted.may_hold(words.hashes(ngram_size))[starts]]
            yield pa.record_batch(
                words.phrases(candidate_starts, ngram_size).value_counts().flatten(),
                ["words", "uses"],
            )


def _hash_phrases(batches: Batches) -> Batches:
    for batch in batches:
        words = Words.of(batch["words"])
        for ngram_size in range(1, CONTEXT_WORDS + 1):
            starts = words.bounds[:-1][np.diff(words.bounds) == ngram_size]
            yield pa.record_batch(
                {"hash": words.hashes(ngram_size)[starts].view(np.int64)}
            )
