"""Small test corpora. All words, names, numbers and keys are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th he in er an re on at ing wh".split(),
    "de": "sch ung ei ich ge ber keit zu ä ß".split(),
    "ru": "ст но то на ен ов ни ра ко ый".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\x00",
    "\ufeffé😀\xa0ß\u2028İ\x1c\x85",
    "one",
    "same text",
    "same text",
]


def words(rng: Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_sentence(rng: Random, word_count: int, lang: str = "en") -> str:
    return " ".join(words(rng, word_count, lang)).capitalize() + "."


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a documents DataFrame from row tuples or texts. Texts use their zero-based index as ``doc_id``."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ],
    )


def add_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus a few with edge-case names."""
    return docs.select(
        "*", *(lit("clash").alias(name) for name in (*names, "c0", "a.b", "count"))
    )


def values_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several columns, ordered by ``doc_id`` with nulls last."""
    sorted_rows = sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    return [
        (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[column] for column in columns)
        )
        for row in sorted_rows
    ]


@contextmanager
def large_table_planning(spark: SparkSession) -> Iterator[None]:
    """Simulate large-table query plans: disable automatic broadcast joins and keep many shuffle partitions."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
