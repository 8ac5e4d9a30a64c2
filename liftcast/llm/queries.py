"""Queries that run each corpus operator on a full table and summarise the output as auditable counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liftcast.functions.columns import with_pushdown_barrier, coalesce_to_zero
from liftcast.llm import embedding_dedup, quality_rules, simhash
from liftcast.llm.byte_bpe import ByteBpe
from liftcast.llm.chat_template import ChatTemplate, format_turns, extract_loss_text
from liftcast.llm.digests import compute_sha256_by_key
from liftcast.llm.execution import to_utf8_bytes
from liftcast.llm.language_id import LanguageModel
from liftcast.llm.merkle import build_manifest, verify_corpus
from liftcast.llm.packing import pack_documents
from liftcast.llm.pii import with_pii_spans
from liftcast.llm.pii_patterns import PII_FORMATS
from liftcast.llm.prefix_trie import build_prefix_trie
from liftcast.llm.quality_classifier import QualityClassifier
from liftcast.llm.seed_extension import with_repeated_words_removed
from liftcast.llm.substring_dedup import with_duplicate_spans_removed
from liftcast.llm.tables import read_corpus
from liftcast.llm.vocabularies import ID_BYTES, vocabulary_path
from liftcast.operators.joins import lookup_join

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# Spark can only hash a single value at a time, and a row must be smaller than 2 GiB.
MAX_DIGESTED_BYTES = 2**30
_NUM_FOLDS = 5


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and ``kept`` flag from a classifier trained on weak labels from the same corpus."""
    docs = read_corpus(spark, data_dir)
    return (
        QualityClassifier.fit(docs)
        .score(docs)
        .select("doc_id", "quality_score", "kept")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_corpus(spark, data_dir), vocabulary_path(PACKING_TOKENIZER), keep_ids=False
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes found in an earlier document; return per-document counts and a digest of the rest."""
    n_bytes = F.octet_length(to_utf8_bytes()).cast("bigint")
    return with_duplicate_spans_removed(read_corpus(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the fixed-format PII spans, plus all spans serialised as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_pii_spans(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in PII_FORMATS),
        F.sha2(format_spans(filter_spans(*PII_FORMATS)), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )


def chat_digests(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_bytes: int = MAX_DIGESTED_BYTES,
) -> DataFrame:
    """Return digests of the turns and loss text parsed back from the formatted records of each ``conv_id``.

    Each turn is formatted and parsed before the shuffle. Turns are sorted by the ``turn`` of their ``record``, nulls
    last, then by position, role and text. If a record yields no turn because of a ``problem``, that problem is
    reported. Formatting has no size limit, but a conversation larger than ``max_bytes`` cannot be hashed and raises
    an error.
    """
    parsed = F.struct(
        F.get(template.parse("formatted"), 0).alias("turn"),
        extract_loss_text("segments").alias("loss"),
    )
    role = F.col("back.turn.role")
    text = F.col("back.turn.text")
    # Shuffle the loss text only when it differs from the turn's text.
    turn_struct = F.struct(
        F.isnull("turn"),
        "turn",
        "position",
        role,
        text,
        F.nullif(F.col("back.loss"), text).alias("loss"),
    )
    turns = (
        format_turns(records, "record", template)
        .withColumn("back", with_pushdown_barrier(parsed))
        .select(
            "conv_id",
            "layout",
            "problem",
            F.when(text.isNotNull(), turn_struct).alias("said"),
            F.length("formatted").alias("chars"),
            F.octet_length("formatted").alias("bytes"),
        )
    )
    conv_bytes = coalesce_to_zero(F.sum("bytes").over(Window.partitionBy("conv_id")))
    error_message = F.format_string(
        f"Conversation %s has more than {max_bytes} bytes to digest", "conv_id"
    )
    validated_turns = turns.withColumn("size", conv_bytes).where(
        F.assert_true(F.col("size") <= max_bytes, error_message).isNull()
    )
    conversations = validated_turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("said")).alias("turns"),
        coalesce_to_zero(F.sum("chars")).alias("formatted_chars"),
        F.array_join(F.sort_array(F.collect_set("layout")), ",").alias("layouts"),
        F.min("problem").alias("problem"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_text = F.array_join(
        F.transform("turns", lambda turn: F.coalesce(turn["loss"], turn["text"])), ""
    )
    return conversations.select(
        "conv_id",
        _count("turns").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "layouts",
        "problem",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 20% marked ``held_out``."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.where(~F.col("held_out")))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group, using a cosine threshold of 0.93 within each label."""
    return embedding_dedup.find_near_duplicates(
        read_corpus(spark, data_dir, "embeddings")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and duplicate group, using 3-word shingles and a Hamming distance of at most 3."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return simhash.near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its results from the base rules and boosted trees fitted to the labels."""
    docs = read_corpus(spark, data_dir)
    trees = quality_rules.fit_trees(docs, read_corpus(spark, data_dir, "labels"))
    statistics_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_rules.apply_quality_rules(docs, trees).select(
        "doc_id", *statistics_columns, "base_failed", "kept", "quality_score"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    tokenizer = ByteBpe.from_rank_file(vocabulary_path(BYTE_RANKS))
    encoded = read_corpus(spark, data_dir).select(
        "doc_id", with_pushdown_barrier(tokenizer.encode("text")).alias("ids")
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def manifest_audit(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Build the manifest of ``docs``, and verify ``copy`` against it document by document."""
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    proof_sha256 = F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256")
    audit = verify_corpus(build_manifest(docs), copy)
    return audit.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of 20+ words found earlier in the corpus; return per-document counts and a digest of the rest."""
    n_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("bigint"),
        lambda acc, run: acc + run["end"] - run["start"],
    )
    return with_repeated_words_removed(
        read_corpus(spark, data_dir), single_spaces=True
    ).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie nodes, each with a digest of the ids of the conversations that end at that node."""
    trie = build_prefix_trie(turns, conversations)
    nodes = lookup_join(
        trie.nodes, compute_sha256_by_key(trie.ends, "node_id", "conv_id"), ["node_id"]
    )
    return nodes.withColumn(
        "ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))
    ).drop("node_id", "parent_id", "sha256")


def _count(array: Column | str) -> Column:
    return F.size(array).cast("bigint")
