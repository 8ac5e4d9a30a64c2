"""Schemas and reader for the corpus tables. Tables are always read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from liftcast.llm.execution import configure_session
from liftcast.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(CORPUS_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )
