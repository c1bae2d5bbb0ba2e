"""From raw documents to token ids: language filter, near-duplicate removal, redaction, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra columns with arbitrary names. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from airskill.llm.bpe import encode_texts, load_vocabulary
from airskill.llm.execution import read_table, stored
from airskill.llm.jaccard import deduplicate_by_component, near_duplicate_components
from airskill.llm.language import UNDETERMINED, identify_language, train_language_model
from airskill.llm.mixing import mix_sources, explode_copies, assign_cyclic_weights
from airskill.llm.pii import redact_pii, train_default_pii_model
from airskill.llm.queries import VOCABULARY_FILE
from airskill.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.4
MAX_NOVELTY = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _preserve_input_columns(stage: Stage) -> Stage:
    """Make a stage return its input columns, aliasing extra columns to avoid collisions with operator columns."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in DOCUMENT_COLUMNS else f"further_{index}"
            for index, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_input_columns
def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as one of the labelled languages.

    Labels are optional. If no document is labelled, all documents containing at least one letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_confident = (col("lang_score") >= MIN_LANGUAGE_SCORE) & (
        col("lang_novelty") <= MAX_NOVELTY
    )
    return identify_language(docs, model).filter(
        (col("lang_pred") != UNDETERMINED) & is_confident
    )


@_preserve_input_columns
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    Rows with the same id are treated as one document, even if their texts differ. Rows with a null id are all
    kept, and texts that are null or contain no words never match as duplicates.
    """
    return deduplicate_by_component(
        docs, near_duplicate_components(docs, shingle_words=5, threshold=0.8)
    )


@_preserve_input_columns
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` for modified texts.

    No rows are dropped, and null or empty texts are left unchanged.
    """
    redacted_docs = redact_pii(docs, train_default_pii_model(spark))
    n_chars = when(col("redacted") != col("text"), length("redacted")).otherwise(
        col("n_chars")
    )
    return redacted_docs.withColumn("n_chars", n_chars).withColumn(
        "text", col("redacted")
    )


@_preserve_input_columns
def resample_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count.

    Duplicate rows are counted separately. A null or empty text is emitted once per full epoch of its source.
    """
    return explode_copies(
        mix_sources(
            docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text. Null text is treated as empty."""
    texts = docs.select("doc_id", "lang", "source", "text")
    encoded = encode_texts(texts, load_vocabulary(VOCABULARY_FILE), verify=True)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "token_ids", n_tokens, "lossless")


STAGES = [
    ("language_id", filter_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mix", resample_by_source_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing intermediate results as Parquet to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder of documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
