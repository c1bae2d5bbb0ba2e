"""Split a large family of shingle sets, such as pages from one template, without losing any similar pair.

A family's template is the set of shingles present in most of its members. A member's deviations are its symmetric
difference with the template, so two members differ by exactly the symmetric difference of their deviations. Each
member's deviations are sorted rarest first and followed by a sentinel shared by the whole family. Two such lists differ
in every entry before their first common one, and the similarity threshold bounds the number of differences (the
positional filter of Xiao et al., WWW 2008). Members therefore only need to be matched on a prefix of their lists.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    xxhash64,
)

from airskill.llm.execution import salted_join, stored, with_arrow_columns
from airskill.operators.relational import lookup_join

FAMILY_KEY = ["family", "band"]

_MEMBER_COLUMNS = [*FAMILY_KEY, "doc_id", "label"]


def _entries(members_df: DataFrame, shingle_sets_df: DataFrame) -> DataFrame:
    """Return each ``entry`` a member shares with another, with its 0-based position ``place`` and the set ``size``."""

    def unpack_shingles(packed: pa.Array) -> list[list[np.ndarray]]:
        return [[np.frombuffer(data, np.int64) for data in packed.to_pylist()]]

    sets_df = with_arrow_columns(
        members_df.select(_MEMBER_COLUMNS).join(shingle_sets_df, "doc_id"),
        ["shingles"],
        unpack_shingles,
        "shingles array<long>",
    )
    sets_df = stored(
        sets_df.withColumns(
            {"set_id": monotonically_increasing_id(), "size": size("shingles")}
        )
    )
    family_sizes_df = stored(
        sets_df.groupBy(*FAMILY_KEY).agg(count("*").alias("n_sets"))
    )
    counts_df = (
        sets_df.select(*FAMILY_KEY, explode("shingles").alias("shingle"))
        .groupBy(*FAMILY_KEY, "shingle")
        .count()
    )
    counts_df = stored(
        lookup_join(
            counts_df.filter(col("count") > 1), family_sizes_df, FAMILY_KEY, "shingle"
        )
    )
    n_with = col("count")
    n_without = col("n_sets") - col("count")

    # The collected list is bounded: shingles present in over half of the sets number less than twice the largest set.
    templates_df = stored(
        counts_df.filter(n_with > n_without)
        .groupBy(*FAMILY_KEY)
        .agg(collect_list("shingle").alias("usual"))
    )
    template = coalesce("usual", array())
    deviations = concat(
        array_except("shingles", template), array_except(template, "shingles")
    ).alias("deviations")
    deviations_df = lookup_join(
        sets_df, templates_df, FAMILY_KEY, "set_id", "left"
    ).select(*_MEMBER_COLUMNS, "set_id", "size", deviations)
    deviations_df = stored(deviations_df).withColumn("place", size("deviations"))

    entry = xxhash64(*FAMILY_KEY, "shingle").alias("entry")
    shared_df = counts_df.select(entry, least(n_with, n_without).alias("n")).filter(
        col("n") > 1
    )
    exploded_df = deviations_df.withColumn("shingle", explode("deviations")).select(
        *_MEMBER_COLUMNS, "set_id", "size", "place", entry
    )
    reverse_rank = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("n"), "entry")
    )
    ranked_df = salted_join(
        exploded_df, shared_df, ["entry"], shared_df, "set_id"
    ).withColumn("place", col("place") - reverse_rank)
    sentinels_df = deviations_df.select(
        *_MEMBER_COLUMNS, "size", "place", xxhash64(*FAMILY_KEY).alias("entry")
    )
    return sentinels_df.unionByName(ranked_df.select(sentinels_df.columns))


def split_families(
    members_df: DataFrame, shingle_sets_df: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Split each family so that any pair with Jaccard similarity >= ``numerator / denominator`` shares a subfamily.

    Each subfamily gets its own ``family`` id, and ``origin`` holds the parent's. ``is_late`` flags a member that has
    used more than its half of the difference budget; two such members need not be compared in this subfamily.
    """
    slack = col("size").cast("long") * (denominator - numerator) - col("place").cast(
        "long"
    ) * (denominator + numerator)
    entries_df = stored(
        _entries(members_df, shingle_sets_df).select(
            *_MEMBER_COLUMNS, "entry", slack.alias("slack")
        )
    )
    entry_stats_df = entries_df.groupBy("entry").agg(
        F.max("slack").alias("most_slack"), count("*").alias("n")
    )
    entry_stats_df = stored(entry_stats_df.filter(col("most_slack") >= 0))
    candidates_df = salted_join(
        entries_df, entry_stats_df, ["entry"], entry_stats_df, "doc_id"
    ).filter(col("slack") + col("most_slack") >= 0)
    candidates_df = stored(
        candidates_df.groupBy(*_MEMBER_COLUMNS, "entry").agg(
            F.max("slack").alias("slack")
        )
    )
    # One changed word produces several deviations. Hash the membership to deduplicate identical subfamilies.
    subfamily_id = bit_xor(xxhash64(*_MEMBER_COLUMNS)).alias("part")
    subfamilies_df = stored(
        candidates_df.groupBy("entry")
        .agg(subfamily_id, count("*").alias("n"))
        .filter(col("n") > 1)
    )
    assigned_df = salted_join(
        candidates_df, subfamilies_df, ["entry"], subfamilies_df, "doc_id"
    )
    deduplicated_df = assigned_df.groupBy(*_MEMBER_COLUMNS, "part").agg(
        (F.max("slack") < 0).alias("is_late")
    )
    return deduplicated_df.selectExpr(
        "family AS origin", "part AS family", "band", "doc_id", "label", "is_late"
    )
