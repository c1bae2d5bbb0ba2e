"""Execution helpers for the corpus operators: table reads, Arrow UDFs, skew joins and materialization."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    conv,
    desc,
    explode,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from airskill.session import materialize

SLICE_BYTES = 4 << 20
SMALL_TABLE_BYTES = 64 << 20
ROWS_PER_SALT = 4096
MAX_SALTS = 1 << 20
SALTED_KEYS = 1 << 17
FILTER_PAGES = 2048
_PAGE_BITS = 1 << 15
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``. A small table with fewer files than cores is repartitioned to use every core."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(n_cores)
        if size_bytes < SMALL_TABLE_BYTES and len(df.inputFiles()) < n_cores
        else df
    )


def stored(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files.

    The result survives executor loss, and executor disks hold the shuffle files of only one step at a time.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, **options)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    counts_df: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on potentially skewed keys. ``counts_df`` holds the row count ``n`` per key.

    Each hot key is salted into up to ``MAX_SALTS`` buckets of about ``ROWS_PER_SALT`` rows, and only hot keys' lookup
    rows are replicated. The salt hashes the ``spread_by`` column and the partition id, so it also spreads duplicate
    rows and is stable across task retries. At most the ``SALTED_KEYS`` most frequent keys are broadcast for salting;
    any other key has less than 1 / ``SALTED_KEYS`` of the rows and stays in one bucket. The counts affect only
    performance, never the result.
    """
    top_keys_df = (
        counts_df.where(col("n") > ROWS_PER_SALT)
        .orderBy(desc("n"), *keys)
        .limit(SALTED_KEYS)
    )
    n_buckets = least(ceil(col("n") / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    hot_keys_df = broadcast(top_keys_df.select(*keys, n_buckets.alias("n_salts")))
    n_salts = coalesce("n_salts", lit(1))
    salt = pmod(F.hash(spread_by, spark_partition_id()), n_salts)
    salted_df = rows.join(hot_keys_df, list(keys), "left").withColumn("salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, list(keys), "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined_df = salted_df.drop("n_salts").join(
        replicated_df.drop("n_salts").hint("shuffle_hash"), [*keys, "salt"], how
    )
    return joined_df.drop("salt")


def split_by_bloom_filter(
    rows: DataFrame, members: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose integer ``key`` may be in ``members`` and the rest.

    This prefilter keeps most wide rows out of an exact join. The blocked Bloom filter sets three bits in one page per
    member. At most ``FILTER_PAGES`` pages of 4 KB are broadcast, so the false positive rate climbs beyond roughly ten
    million members.
    """
    key_col = col(key).cast("long")
    page = pmod(xxhash64(key_col), lit(FILTER_PAGES))
    bits = [pmod(xxhash64(key_col, lit(seed)), lit(_PAGE_BITS)) for seed in range(3)]

    def is_bit_set(bit: Column) -> Column:
        byte = substring("filter_bits", shiftright(bit, 3).cast("int") + 1, 1)
        return getbit(
            conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
        ).eqNullSafe(1)

    bits_df = members.select(
        page.alias("filter_page"), explode(array(*bits)).alias("bit")
    ).repartition("filter_page")
    pages_df = stored(
        bits_df.groupBy("filter_page").agg(
            bitmap_construct_agg("bit").alias("filter_bits")
        )
    )
    joined_df = rows.join(broadcast(pages_df), page == col("filter_page"), "left")
    might_contain = reduce(and_, map(is_bit_set, bits))
    return joined_df.where(might_contain).drop(*pages_df.columns), joined_df.where(
        ~might_contain
    ).drop(*pages_df.columns)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``SLICE_BYTES``, unless a limit is already configured.

    Spark's default lets a batch of texts reach 64 MB. Each running task holds several off-heap copies of it, in the
    JVM and in its Python worker, and both retain that memory for later tasks.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SLICE_BYTES)


def iter_batch_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch`` of at most ``SLICE_BYTES`` (or a single row) to bound Python worker memory."""
    if batch.nbytes > SLICE_BYTES and batch.num_rows > 1:
        yield from iter_batch_slices(batch[: batch.num_rows // 2])
        yield from iter_batch_slices(batch[batch.num_rows // 2 :])
    elif batch.num_rows:
        yield batch


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def with_arrow_columns(
    rows: DataFrame,
    columns: Sequence[str],
    compute_fn: Callable[..., Sequence],
    fields: str,
) -> DataFrame:
    """Add the columns in the DDL schema ``fields`` by applying ``compute_fn`` to Arrow arrays of ``columns``.

    ``compute_fn`` runs on the executors and returns one list or array per field. Existing columns with the same
    name as a field are overwritten; all others pass through regardless of their names. No shuffle is required.
    """
    added_schema = StructType.fromDDL(fields)
    column_names = [name.lower() for name in rows.columns]
    input_indices = [column_names.index(column.lower()) for column in columns]
    passthrough_indices = [
        index
        for index, name in enumerate(column_names)
        if name not in added_schema.names
    ]
    output_fields = [
        rows.schema[index] for index in passthrough_indices
    ] + added_schema.fields
    positional_schema = StructType(
        [
            StructField(f"c{index}", field.dataType)
            for index, field in enumerate(output_fields)
        ]
    )
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                values = compute_fn(
                    *(batch_slice.column(index) for index in input_indices)
                )
                arrays = [
                    pa.array(value, arrow_type)
                    for value, arrow_type in zip(values, arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [batch_slice.column(index) for index in passthrough_indices]
                    + arrays,
                    positional_schema.names,
                )

    limit_arrow_batch_size(rows.sparkSession)
    positional_df = rows.toDF(*(f"c{index}" for index in range(len(column_names))))
    return positional_df.mapInArrow(append_columns, positional_schema).toDF(
        *(field.name for field in output_fields)
    )
