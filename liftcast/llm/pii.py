"""Detect PII using fixed formats and context patterns bootstrapped from their matches.

Format matches are the seed instances. The words adjacent to an instance form lexical patterns, and patterns and
instances form a corpus-wide bipartite graph whose two sides are scored alternately in Spark (Agichtein and Gravano,
"Snowball", 2000). A pattern is trusted if its words consistently occur next to known instances and rarely next to
ordinary text. Other identifiers next to trusted patterns become known instances, which induce more patterns.

A known instance is not automatically masked. Each occurrence must match a trusted pattern, unless the instance matches
one in a majority of both its occurrences and its distinct contexts. Requiring both stops duplicates of one sentence
from dominating the vote. Plain numbers must always match a trusted pattern, and dates are treated as ordinary text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftcast.functions.columns import coalesce_to_empty_array, coalesce_to_zero
from liftcast.llm.execution import (
    apply_row_udf,
    make_temp_column_name,
    stored,
    to_utf8_bytes,
)
from liftcast.llm.phrase_counts import count_phrase_occurrences
from liftcast.llm.pii_patterns import PII_FORMATS, IDENTIFIER, NUMBER, mentions
from liftcast.operators.joins import broadcast_if_small, lookup_join

PII_KINDS = [*PII_FORMATS, IDENTIFIER]

_PATTERN_KEY = ["leads", "words"]
_PATTERNS_SCHEMA = "array<struct<leads: boolean, words: binary>>"
_MENTIONS_SCHEMA = f"array<struct<kind: string, start: int, end: int, instance: string, patterns: {_PATTERNS_SCHEMA}>>"
_SPAN_COLUMNS = ["row", "kind", "start", "end"]


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for bootstrapping context patterns.

    A pattern is trusted once it has at least ``min_instances`` distinct known instances and a confidence of at least
    ``min_confidence``. Confidence is the weighted mean score over all occurrences of the pattern's words, smoothed
    with one pseudo-occurrence next to an unknown identifier. An occurrence next to a known instance takes that
    instance's score and any other scores 0; occurrences next to an unknown identifier are down-weighted to
    ``unknown_weight``. Each pattern keeps its highest confidence across iterations.

    ``cues`` are lowercase phrases of one or two words that often precede a secret. They need no known instances:
    an unknown identifier after a cue, other than a plain number, scores ``cue_prior`` at full weight. This is only
    a prior, and is outweighed if the corpus uses the cue as an ordinary word.
    """

    iterations: int = 3
    min_instances: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    cues: tuple[str, ...] = ("token", "password", "secret", "api key", "access key")
    cue_prior: float = 0.9

    def __post_init__(self) -> None:
        if self.iterations < 1:
            raise ValueError("The graph must be scored at least once")


def with_pii_spans(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig(), column: str = "pii"
) -> DataFrame:
    """Add or replace ``column`` with an array of PII spans, each with a ``kind``, ``start`` and ``end``.

    Spans are sorted by start and then by ``PII_KINDS`` order. Offsets are in code points, and ends are exclusive.
    Spans detected only from context have the kind ``identifier`` and never overlap other spans. Texts are searched
    in full regardless of length; null and empty texts have no spans. Rows with duplicate or null ids each get the
    spans of their own text, and empty input produces empty output.
    """
    all_mentions = _extract_mentions(docs)
    context_spans = _filter_accepted_mentions(
        all_mentions, *_score_patterns_and_instances(all_mentions, docs, config)
    ).withColumn("kind", F.lit(IDENTIFIER))
    accepted_spans = (
        all_mentions.where(_is_seed()).select(*_SPAN_COLUMNS).union(context_spans)
    )

    kind_order = F.array_position(F.lit(PII_KINDS), F.col("kind")).alias("order")
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", kind_order, "end", "kind"))
    )
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    key_column = make_temp_column_name()
    spans_column = make_temp_column_name()
    spans_by_row = accepted_spans.groupBy(F.col("row").alias(key_column)).agg(
        spans.alias(spans_column)
    )
    joined = lookup_join(
        docs.withColumn(key_column, _row_key()), spans_by_row, [key_column]
    )
    return joined.withColumn(column, coalesce_to_empty_array(spans_column)).drop(
        key_column, spans_column
    )


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null text stays null.
    """
    spans_column = make_temp_column_name()
    text_if_has_pii = F.when(F.size(spans_column) > 0, F.col("text").cast("binary"))
    masked_text = F.coalesce(
        apply_row_udf(lambda: _mask_spans, "string", text_if_has_pii, spans_column),
        "text",
    )
    return (
        with_pii_spans(docs, config, spans_column)
        .withColumn("text", masked_text)
        .drop(spans_column)
    )


def learn_trusted_patterns(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the trusted patterns learned from a corpus, for review.

    Each row has the pattern's ``words``, its ``confidence`` and whether it precedes the instance (``leads``).
    """
    patterns, _ = _score_patterns_and_instances(_extract_mentions(docs), docs, config)
    return patterns.withColumn("words", F.col("words").cast("string"))


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("content"))


def _is_seed() -> Column:
    return F.col("kind").isin(*PII_FORMATS)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    all_mentions = docs.select(
        _row_key().alias("row"),
        F.inline(apply_row_udf(lambda: mentions, _MENTIONS_SCHEMA, to_utf8_bytes())),
    )
    return stored(all_mentions.withColumn("instance", F.unhex(F.md5("instance"))))


def _score_patterns_and_instances(
    all_mentions: DataFrame, docs: DataFrame, config: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted patterns with their ``confidence`` and the known instances with their ``score`` (1 for seeds)."""
    graph = _build_pattern_graph(all_mentions, docs, config)
    seeds = all_mentions.where(_is_seed()).select("instance", F.lit(1.0).alias("score"))
    known_instances = seeds.distinct()
    trusted_patterns = graph.select(
        *_PATTERN_KEY, F.lit(0.0).alias("confidence")
    ).limit(0)
    pattern_counts = [0]
    for _ in range(config.iterations):
        scored_patterns = trusted_patterns.union(
            _filter_confident_patterns(
                lookup_join(graph, known_instances, ["instance"]), config
            )
        )
        trusted_patterns = broadcast_if_small(
            scored_patterns.groupBy(*_PATTERN_KEY).agg(
                F.max("confidence").alias("confidence")
            )
        )
        extracted_instances = lookup_join(
            graph, trusted_patterns, _PATTERN_KEY, "inner"
        ).select("instance", "confidence")
        noisy_or_score = 1 - F.product(1 - F.col("score"))
        known_instances = (
            seeds.union(extracted_instances)
            .groupBy("instance")
            .agg(noisy_or_score.alias("score"))
        )
        pattern_counts.append(trusted_patterns.count())
        if pattern_counts[-1] == pattern_counts[-2]:
            break
    return trusted_patterns, known_instances


def _build_pattern_graph(
    all_mentions: DataFrame, docs: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the pattern-instance edges for cues and for patterns with enough instances to be trusted.

    ``uses`` is the number of times the pattern's words occur in the corpus.
    """
    edges = all_mentions.select("instance", "kind", F.inline("patterns")).groupBy(
        *_PATTERN_KEY, "instance"
    )
    edges = stored(
        edges.agg(
            F.count("*").alias("count"),
            F.bool_and(F.col("kind") == NUMBER).alias("is_number"),
        )
    )
    patterns = (
        edges.groupBy(*_PATTERN_KEY)
        .count()
        .where((F.col("count") >= config.min_instances) | _is_cue(config))
    )
    return stored(
        lookup_join(
            edges,
            count_phrase_occurrences(
                patterns, docs.select(to_utf8_bytes().alias("text"))
            ),
            ["words"],
            "inner",
        )
    )


def _filter_confident_patterns(
    scored_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    is_cue = _is_cue(config)
    is_unknown = F.col("score").isNull() & ~(is_cue & F.col("is_number"))
    pattern_stats = scored_edges.groupBy(*_PATTERN_KEY, "uses").agg(
        F.count("score").alias("instances"),
        F.sum("count").alias("mentions"),
        coalesce_to_zero(F.sum(F.col("count") * F.col("score"))).alias("support"),
        coalesce_to_zero(F.sum(F.when(is_unknown, F.col("count")))).alias("unknown"),
    )
    weighted_unknown_count = 1 + F.when(is_cue, 1).otherwise(
        config.unknown_weight
    ) * F.col("unknown")
    total_score = (
        F.col("support")
        + F.when(is_cue, config.cue_prior).otherwise(0) * weighted_unknown_count
    )
    confidence = total_score / (
        F.greatest("uses", "mentions") - F.col("unknown") + weighted_unknown_count
    )
    is_eligible = is_cue | (F.col("instances") >= config.min_instances)
    return pattern_stats.where(
        is_eligible & (confidence >= config.min_confidence)
    ).select(*_PATTERN_KEY, confidence)


def _is_cue(config: BootstrapConfig) -> Column:
    return F.col("leads") & F.col("words").cast("string").isin(list(config.cues))


def _filter_accepted_mentions(
    all_mentions: DataFrame, trusted_patterns: DataFrame, known_instances: DataFrame
) -> DataFrame:
    """Return the spans of mentions that match no fixed format but are classified as PII from their context."""
    candidates = lookup_join(
        all_mentions.where(~_is_seed()), known_instances, ["instance"], "left_semi"
    )
    candidate_patterns = candidates.select(
        *_SPAN_COLUMNS,
        "instance",
        F.xxhash64("patterns").alias("context"),
        F.inline_outer("patterns"),
    )
    mention_votes = lookup_join(
        candidate_patterns, trusted_patterns, _PATTERN_KEY
    ).groupBy(*_SPAN_COLUMNS, "instance", "context")
    mention_votes = stored(
        mention_votes.agg(
            F.when(F.count("confidence") > 0, 1).otherwise(-1).alias("vote")
        )
    )

    context_votes = (
        mention_votes.where(F.col("kind") != NUMBER)
        .groupBy("instance", "context", "vote")
        .count()
    )
    majority = F.least(F.sum("vote"), F.sum(F.col("vote") * F.col("count"))).alias(
        "majority"
    )
    votes_with_majority = lookup_join(
        mention_votes, context_votes.groupBy("instance").agg(majority), ["instance"]
    )
    return votes_with_majority.where(F.greatest("vote", "majority") > 0).select(
        *_SPAN_COLUMNS
    )


def _mask_spans(data: bytes | None, spans: list[dict]) -> str | None:
    if data is None:
        return None
    text = data.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
