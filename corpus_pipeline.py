"""Five-stage pipeline, built on ``liftcast.llm``, that turns a raw corpus into packed training sequences.

Each stage reads the previous stage's output. All but the last return the ``documents`` table's columns regardless of
any extra input columns, recomputing ``n_chars`` where the text may have changed. Texts are never truncated, nulls in
``lang``, ``source`` and ``n_chars`` do not affect processing, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftcast.llm.execution import configure_session
from liftcast.llm.packing import pack_documents
from liftcast.llm.pii import redact
from liftcast.llm.quality_classifier import QualityClassifier
from liftcast.llm.queries import PACKING_TOKENIZER
from liftcast.llm.simhash import drop_near_duplicates
from liftcast.llm.substring_dedup import remove_duplicate_spans
from liftcast.llm.tables import read_corpus
from liftcast.llm.vocabularies import vocabulary_path
from liftcast.runtime import new_scratch_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and filter out those it rejects.

    Rows with null text or no words are dropped. All other rows, including duplicates, are scored on full text only.
    """
    docs = _select_document_columns(spark, docs)
    return (
        QualityClassifier.fit(docs).score(docs).where("kept").select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the lowest ID in each cluster.

    Null and empty texts form one cluster. Identical rows are kept once; rows with a null ID are deduplicated by text.
    """
    return drop_near_duplicates(
        _select_document_columns(spark, docs), shingle_words=3, radius=3
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that also appear in a document with a lower ID.

    All rows are kept, even if their text becomes empty. Null text stays null, and rows with a null ID keep their text.
    """
    return _recompute_char_counts(
        remove_duplicate_spans(_select_document_columns(spark, docs))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders naming their type. All rows are kept, and null text stays null."""
    return _recompute_char_counts(redact(_select_document_columns(spark, docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return each chunk with its token IDs and position in a 2,048-token sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end token, and long texts are split.
    """
    return pack_documents(
        _select_document_columns(spark, docs), vocabulary_path(PACKING_TOKENIZER)
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each writes Parquet to the shared folder for the next."""
    df = read_corpus(spark, sf_dir)
    scratch_dir = new_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        df = spark.read.parquet(f"{scratch_dir}/{name}")
    return df


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_session(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
