"""Flatten JSON documents whose schema is not known in advance."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_repeat,
    array_size,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    json_object_keys,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    nullif,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
)

from airskill.functions.documents import (
    json_elements,
    json_field,
    json_type,
    json_members,
    json_text,
    parse_json_strict,
    allow_duplicate_json_keys,
)
from airskill.operators.relational import with_columns_evaluated_once
from airskill.session import materialize
from airskill.sources.responses import deduplicate_payloads

MAX_COLUMNS = 10_000
OTHER_FIELDS_COLUMN = "other_fields"

_RECORD_KEY = ["payload_id", "position"]
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def _parse_documents(payloads: DataFrame) -> DataFrame:
    unique_payloads = deduplicate_payloads(allow_duplicate_json_keys(payloads))
    return with_columns_evaluated_once(
        unique_payloads, document=parse_json_strict(col("payload"), "variant")
    )


def explode_json_records(
    payloads: DataFrame, record_path: str | None = None
) -> DataFrame:
    """Explode each distinct document into one row per ``record``, with its ``position`` in the document.

    Records come from the array at ``record_path``. Without a path, use the top-level array, falling back to the
    object's first array-valued member and then to the object itself. Scalars and invalid JSON produce no rows.
    """
    document = col("document")
    if record_path is not None:
        records = json_elements(json_field(document, record_path))
    else:
        # Variants sort object members by key, so recover the original order from the raw JSON.
        array_members = map_filter(
            json_members(document), lambda _, member: json_elements(member).isNotNull()
        )
        ordered_keys = array_intersect(
            json_object_keys("payload"), map_keys(array_members)
        )
        first_array = json_elements(array_members[get(ordered_keys, 0)])
        object_records = when(
            json_members(document).isNotNull(), coalesce(first_array, array(document))
        )
        records = coalesce(json_elements(document), object_records)
    return _parse_documents(payloads).select(
        "payload_id", "loaded_at", posexplode(records).alias("position", "record")
    )


def find_unreadable_documents(payloads: DataFrame) -> DataFrame:
    """Return documents that cannot contain records, with ``problem`` set to ``invalid_json`` or ``scalar``."""
    document = col("document")
    is_container = (
        json_elements(document).isNotNull() | json_members(document).isNotNull()
    )
    problem = when(document.isNull(), "invalid_json").otherwise("scalar")
    return (
        _parse_documents(payloads)
        .filter(~is_container)
        .select("payload_id", "loaded_at", problem.alias("problem"))
    )


def _nesting_depth(value: Column) -> Column:
    """Compute a variant's maximum object nesting depth by counting braces outside string literals."""

    def make_state(depth: Column, max_depth: Column) -> Column:
        return struct(depth.alias("level"), max_depth.alias("deepest"))

    def update_depth(acc: Column, brace: Column) -> Column:
        depth = acc["level"] + when(brace == "{", 1).otherwise(-1)
        return make_state(depth, greatest(depth, acc["deepest"]))

    braces = regexp_replace(to_json(value), r'"(?:[^"\\]++|\\.)*+"|[^{}"]++', "")
    return aggregate(split(braces, ""), make_state(lit(0), lit(0)), update_depth)[
        "deepest"
    ]


def extract_leaf_fields(record: Column) -> Column:
    """Flatten a variant object into an array of leaf values, each with its dot-separated ``field_name``.

    Objects are expanded to any depth, while arrays are left intact. Nulls and empty objects are dropped.
    """

    def get_members(value: Column, prefix: Column) -> Column:
        def to_field(member: Column) -> Column:
            return struct(
                concat(prefix, member["key"]).alias("field_name"),
                member["value"].alias("value"),
            )

        return transform(map_entries(json_members(value)), to_field)

    def expand_field(field: Column) -> Column:
        return coalesce(
            get_members(field["value"], concat(field["field_name"], lit("."))),
            array(field),
        )

    def flatten_level(fields: Column, _: Column) -> Column:
        has_objects = exists(
            fields, lambda field: json_members(field["value"]).isNotNull()
        )
        return when(has_objects, flatten(transform(fields, expand_field))).otherwise(
            fields
        )

    leaves = aggregate(
        array_repeat(lit(0), _nesting_depth(record) - 1),
        get_members(record, lit("")),
        flatten_level,
    )
    return F.filter(leaves, lambda field: json_type(field["value"]).isNotNull())


def with_leaf_fields(records: DataFrame) -> DataFrame:
    """Replace ``record`` with ``fields``, the output of :func:`extract_leaf_fields` sorted by name.

    Keys may contain dots, so a record can have duplicate field names. Each field gets a zero-based occurrence index,
    ``repeat``. A single sort groups the duplicates, keeping the cost close to linear in the number of fields.
    """
    sorted_names = col("order")
    group_starts = col("starts")

    def is_group_start(i: Column) -> Column:
        return ~get(sorted_names, i)["field_name"].eqNullSafe(
            get(sorted_names, i - 1)["field_name"]
        )

    def enumerate_group(start: Column, group_index: Column) -> Column:
        def get_indexed_leaf(_: Column, occurrence: Column) -> Column:
            return col("leaves")[sorted_names[start + occurrence]["at"]].withField(
                "repeat", occurrence
            )

        return transform(
            array_repeat(
                start, coalesce(get(group_starts, group_index + 1), start) - start
            ),
            get_indexed_leaf,
        )

    names = transform(
        "leaves",
        lambda leaf, i: struct(leaf["field_name"].alias("field_name"), i.alias("at")),
    )
    df = with_columns_evaluated_once(records, leaves=extract_leaf_fields(col("record")))
    df = with_columns_evaluated_once(df, order=sort_array(names))
    df = with_columns_evaluated_once(
        df, starts=F.filter(sequence(lit(0), array_size(sorted_names)), is_group_start)
    )
    df = with_columns_evaluated_once(
        df, fields=flatten(transform(group_starts, enumerate_group))
    )
    return df.drop("record", "leaves", "order", "starts")


def flatten_json(
    payloads: DataFrame, record_path: str | None = None, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Flatten the records from :func:`explode_json_records` into one string column per dot-separated field name.

    Documents are parsed once, and arrays are serialized as JSON. If there are more than ``max_columns`` fields
    (e.g. when keys are IDs), the most frequent become columns and a final ``other_fields`` column holds each
    record's remaining fields as JSON.
    """

    def to_cell(field: Column) -> Column:
        name = field["field_name"]
        occurrence = field["repeat"]
        key = concat(lit("c"), sha2(concat_ws("#", name, occurrence), 224))
        struct_fields = {
            "key": key,
            "field_name": name,
            "repeat": occurrence,
            "value": json_text(field["value"]),
        }
        return struct(*(expr.alias(alias) for alias, expr in struct_fields.items()))

    records = with_leaf_fields(explode_json_records(payloads, record_path))
    records = materialize(
        records.select(*_RECORD_KEY, transform("fields", to_cell).alias("cells"))
    )
    field_counts = (
        records.select(inline("cells")).groupBy("field_name", "repeat", "key").count()
    )
    top_fields = (
        field_counts.orderBy(desc("count"), "field_name", "repeat")
        .limit(max_columns + 1)
        .collect()
    )
    columns = sorted(top_fields[:max_columns])
    keys = [column.key for column in columns]
    names = [column.field_name for column in columns]
    select_exprs = [_pivot_cells(keys)] if keys else []
    if len(top_fields) > max_columns:
        select_exprs = [*select_exprs, _overflow_fields_json(keys)]
        names = [*names, OTHER_FIELDS_COLUMN]
    return records.select(*_RECORD_KEY, *select_exprs).toDF(
        *_disambiguate_names([*_RECORD_KEY, *names])
    )


def _pivot_cells(keys: Sequence[str]) -> Column:
    """Pivot ``cells`` into one column per key. The JSON reader uses hash lookups, whereas map lookups are linear."""
    cells_json = to_json(map_from_arrays("cells.key", "cells.value"))
    return inline(
        array(
            from_json(
                cells_json,
                ", ".join(f"{key} string" for key in keys),
                _UNLIMITED_STRING_OPTIONS,
            )
        )
    )


def _overflow_fields_json(keys: Sequence[str]) -> Column:
    """Return the ``field_name`` and ``value`` of ``cells`` not in ``keys`` as JSON, or null if there are none."""
    overflow = F.filter("cells", lambda cell: ~cell["key"].isin(keys))
    return nullif(
        to_json(transform(overflow, lambda cell: cell.dropFields("key", "repeat"))),
        lit("[]"),
    )


def _disambiguate_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to case-insensitive duplicate names, which Spark would treat as ambiguous."""
    name_counts, result = Counter(), []
    for name in names:
        name_counts[name.lower()] += 1
        result.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}#{name_counts[name.lower()]}"
        )
    return result


def profile_fields(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null record count, JSON types and first-seen time for each feed and flattened field."""
    feed_dfs = [
        explode_json_records(payloads).withColumn("feed", lit(feed))
        for feed, payloads in feeds.items()
    ]
    records = reduce(DataFrame.unionByName, feed_dfs).filter(
        json_members(col("record")).isNotNull()
    )
    values = with_leaf_fields(records).select("feed", "loaded_at", inline("fields"))
    json_types = [
        when(bool_or(col("kind") == kind), kind)
        for kind in ("array", "boolean", "number", "string")
    ]
    field_stats = (
        values.withColumn("kind", json_type(col("value")))
        .groupBy("feed", "field_name")
        .agg(
            count_if(col("repeat") == 0).alias("n_filled"),
            concat_ws(",", *json_types).alias("kinds"),
            F.min("loaded_at").alias("first_seen"),
        )
    )
    return field_stats.join(
        records.groupBy("feed").agg(count("*").alias("n_records")), "feed"
    ).select("feed", "field_name", "n_records", "n_filled", "kinds", "first_seen")
