"""Report queries taking ``(spark, data_dir)``. Each runs a corpus operator on a full table and hashes text outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    raise_error,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from airskill.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from airskill.llm.execution import read_table
from airskill.llm.jaccard import near_duplicate_components
from airskill.llm.language import identify_language, train_language_model
from airskill.llm.license_templates import BASE_NOTICES
from airskill.llm.licenses import scan_licenses
from airskill.llm.mixing import mix_sources, assign_cyclic_weights
from airskill.llm.negatives import mine_hard_negatives
from airskill.llm.pii import VERIFIED_KINDS, redact_pii, train_default_pii_model
from airskill.llm.quality import score_quality, train_line_model
from airskill.llm.repeats import remove_repeated_passages
from airskill.llm.search import top_inner_products
from airskill.llm.secrets import scan_secrets, train_default_secret_model
from airskill.llm.token_counts import count_tokens, load_piece_counter
from airskill.llm.vectors import quantize
from airskill.llm.whitening import whitened_components

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of the three base notices."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_spans = F.filter(
        "license_spans", lambda span: span["template"] < len(BASE_NOTICES)
    )
    return scanned.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the held-out third and rows with a null id."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions = identify_language(
        docs.drop("lang"), train_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and summarize the result for each document.

    ``n_repeated`` counts the bytes in repeats of at least 200 bytes, which reveals shared paragraphs too short to remove.
    """
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=400, report_bytes=200
    )
    n_repeated = aggregate(
        "repeated",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("bytes", 256).alias("kept_sha256"),
        n_repeated.alias("n_repeated"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, fraction of content lines and quality filter result."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(
        docs, train_line_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "content_share"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(VOCABULARY_FILE, tokenizer_dir)
    encoded = encode_texts(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return decode_tokens(encoded.drop("text"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate keys, tokens and passwords in each document, using the ``source`` column as the file path."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"),
        train_default_secret_model(spark),
        "source",
    )
    return scanned.select(
        "doc_id",
        size("secrets").cast("long").alias("n_secrets"),
        _format_spans(col("secrets")).alias("spans"),
        coalesce(array_max("secrets.probability"), lit(0.0)).alias("score"),
        sha2(coalesce("redacted", lit("")), 256).alias("redacted_sha256"),
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII in each document and count the verified spans by kind."""
    scanned = redact_pii(
        read_table(spark, data_dir, "documents"), train_default_pii_model(spark)
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scanned.withColumn(
        "base", F.filter("pii_spans", lambda span: span["verified"])
    ).select(
        "doc_id",
        *map(count_spans, VERIFIED_KINDS),
        sha2(_format_spans(col("base")), 256).alias("base_sha256"),
        _format_spans(col("pii_spans")).alias("spans"),
        size("pii_spans").cast("long").alias("n_spans"),
        sha2(coalesce("redacted", lit("")), 256).alias("redacted_sha256"),
    )


def exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th vector, after quantizing to steps of 1/64.

    The query fails if a vector's norm is too large to guarantee exact inner products.
    """
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    norm_check = when(
        squared_norm >= 2.0**53, raise_error("a vector is too large for exact products")
    )
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 64)
    )
    vectors = vectors.withColumn("embedding", norm_check.otherwise(col("embedding")))
    neighbors = top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )
    return neighbors.withColumn("score", col("score").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a mix 1.5 times the corpus size, cycling source weights 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )
    sampled_words = (col("size") * col("n_copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "n_copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 512-token context window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(docs, load_piece_counter(TOKENIZER_FILE, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > 512)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the vectors to steps of 1/64 and project them onto the top 32 whitened principal components."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 64)
    )
    return whitened_components(vectors, n_components=32)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five hard negatives for each of the five positives of every 100th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(vectors.filter(col("vec_id") % 100 == 0), vectors)
