"""Compute the six-level European air quality index and evaluate forecast accuracy against it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from airskill.domain import (
    BREAKPOINTS,
    FORECAST,
    LEVEL_COLOURS,
    LEVEL_LABELS,
    LEVELS,
    LOCAL_ZONE,
    MEASURED,
    POOR_LEVEL,
    Breakpoints,
)
from airskill.functions.levels import index_level
from airskill.functions.numbers import percentage
from airskill.functions.text import decode_labels
from airskill.functions.times import local_date, utc_to_local
from airskill.operators.relational import drop_null_rows, filter_by_values
from airskill.schemas import FACT_KEY

STATION_HOUR_KEY = ["station_id", "ts_hour"]
_INDEX_COLUMNS = ["measured_index", "forecast_index"]


def _max_level(level_column: str, observation_type: str) -> Column:
    return F.max(when(col("observation_type") == observation_type, col(level_column)))


def filter_gradable_facts(
    facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Keep facts that have an index level. Filtering on stored columns allows pushdown to the Parquet scan."""
    return drop_null_rows(
        filter_by_values(facts, "indicator_id", breakpoints), ["value"]
    )


def pollutant_index(
    facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Return each fact with its index level, which is null for null values and indicators without breakpoints."""
    return facts.select(
        *FACT_KEY, "value", index_level("value", breakpoints).alias("pollutant_index")
    )


def grade_facts(facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS) -> DataFrame:
    """Return the rows of :func:`pollutant_index` with a non-null level."""
    return pollutant_index(filter_gradable_facts(facts, breakpoints), breakpoints)


def overall_index(
    facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Return the highest pollutant level per station, hour and observation type. Only one pollutant is required."""
    graded = grade_facts(facts, breakpoints)
    return graded.groupBy(*STATION_HOUR_KEY, "observation_type").agg(
        F.max("pollutant_index").alias("overall_index")
    )


def station_hours(
    facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Return one row per station hour with its measured and forecast overall index, either of which may be null.

    ``n_levels`` counts the pollutant levels contributing to the two. A single aggregation avoids a self-join of
    :func:`overall_index`.
    """
    return (
        grade_facts(facts, breakpoints)
        .groupBy(*STATION_HOUR_KEY)
        .agg(
            _max_level("pollutant_index", MEASURED).alias("measured_index"),
            _max_level("pollutant_index", FORECAST).alias("forecast_index"),
            count("*").alias("n_levels"),
        )
    )


def index_match(facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS) -> DataFrame:
    """Compare the overall indexes of station hours that have both. They may be based on different pollutants."""
    paired = drop_null_rows(station_hours(facts, breakpoints), _INDEX_COLUMNS)
    return paired.select(
        *STATION_HOUR_KEY, *_INDEX_COLUMNS, _levels_match().alias("levels_match")
    )


def index_series(
    facts: DataFrame, zone: str = LOCAL_ZONE, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Return station hours with either overall index, in local time. ``levels_match`` is null if one is missing."""
    ts_local = utc_to_local("ts_hour", zone).alias("ts_local")
    hourly = station_hours(facts, breakpoints)
    return hourly.select(
        *STATION_HOUR_KEY,
        ts_local,
        *_INDEX_COLUMNS,
        _levels_match().alias("levels_match"),
    )


def _levels_match() -> Column:
    return col("measured_index") == col("forecast_index")


def latest_index(column: str = "measured_index") -> Column:
    """Aggregate :func:`station_hours` to the value of ``column`` in the latest hour with a measured index."""
    return max_by(column, when(col("measured_index").isNotNull(), col("ts_hour")))


def mean_index(column: str = "measured_index") -> Column:
    """Aggregate :func:`station_hours` to the mean of an overall index, ignoring nulls."""
    return avg(column)


def index_match_rate() -> Column:
    """Aggregate :func:`station_hours` to the percentage of paired hours that match, or null if none are paired."""
    return percentage(count_if(_levels_match()), count(_levels_match()))


def index_kpis(facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS) -> DataFrame:
    """Compute the latest and mean measured index and the forecast match rate per station."""
    return (
        station_hours(facts, breakpoints)
        .groupBy("station_id")
        .agg(
            latest_index().alias("latest_index"),
            decode_labels(latest_index(), LEVEL_LABELS).alias("latest_label"),
            mean_index().alias("mean_index"),
            count(_levels_match()).alias("paired_hours"),
            index_match_rate().alias("match_pct"),
        )
    )


def station_map_snapshot(facts: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Return each station's coordinates and latest measured index, with its label, colour and same-hour forecast."""
    latest = (
        station_hours(facts)
        .groupBy("station_id")
        .agg(
            *(
                latest_index(column).alias(column)
                for column in ("ts_hour", *_INDEX_COLUMNS)
            )
        )
    )
    stations = dim_station.select("station_id", "station_name", "lat", "lon").join(
        latest, "station_id", "left"
    )
    level = col("measured_index")
    return stations.withColumns(
        {
            "label": decode_labels(level, LEVEL_LABELS),
            "colour": decode_labels(level, LEVEL_COLOURS),
        }
    )


def full_index_match(
    facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Compute index agreement per station over the hours in which every pollutant was both measured and forecast."""
    complete_hours = station_hours(facts, breakpoints).filter(
        col("n_levels") == 2 * len(breakpoints)
    )
    return complete_hours.groupBy("station_id").agg(
        count("*").alias("full_hours"),
        count_if(_levels_match()).alias("n_match"),
        count_if(col("forecast_index") > col("measured_index")).alias("n_over"),
        count_if(col("forecast_index") < col("measured_index")).alias("n_under"),
        index_match_rate().alias("match_pct"),
    )


def index_confusion_matrix(matches: DataFrame) -> DataFrame:
    """Count the station hours from :func:`index_match` by measured and forecast level, including empty cells."""
    levels = explode(lit(list(LEVELS)))
    cells = (
        matches.sparkSession.range(1)
        .select(levels.alias("measured_index"))
        .withColumn("forecast_index", levels)
    )
    cell_counts = cells.join(
        matches.groupBy(*_INDEX_COLUMNS).count(), _INDEX_COLUMNS, "left"
    )
    matrix = cell_counts.select(
        *_INDEX_COLUMNS, coalesce("count", lit(0)).alias("n_hours")
    )
    row_total = F.sum("n_hours").over(Window.partitionBy("measured_index"))
    return matrix.withColumn("row_pct", percentage(col("n_hours"), row_total))


def poor_air_warning_skill(
    matches: DataFrame, poor_level: int = POOR_LEVEL, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Score the forecast as a warning per local day: hits, misses, false alarms and true negatives per station."""
    daily = matches.groupBy("station_id", local_date("ts_hour", zone)).agg(
        (F.max("measured_index") >= poor_level).alias("poor"),
        (F.max("forecast_index") >= poor_level).alias("warned"),
    )
    is_poor = col("poor")
    has_warning = col("warned")
    hits = count_if(is_poor & has_warning)
    false_alarms = count_if(~is_poor & has_warning)
    return daily.groupBy("station_id").agg(
        hits.alias("hits"),
        count_if(is_poor & ~has_warning).alias("misses"),
        false_alarms.alias("false_alarms"),
        count_if(~is_poor & ~has_warning).alias("quiet_days"),
        try_divide(hits, count_if(is_poor)).alias("hit_rate"),
        try_divide(false_alarms, count_if(has_warning)).alias("false_alarm_ratio"),
    )


def dominant_pollutant(
    facts: DataFrame, breakpoints: Breakpoints = BREAKPOINTS
) -> DataFrame:
    """Count the hours in which each pollutant determines the overall index, per station and observation type.

    ``n_dominant`` includes ties with other pollutants; ``n_sole`` excludes them.
    """
    levels = {indicator: col(f"level_{indicator}") for indicator in breakpoints}
    hourly = (
        grade_facts(facts, breakpoints)
        .groupBy(*STATION_HOUR_KEY, "observation_type")
        .agg(
            F.max("pollutant_index").alias("overall"),
            *(
                F.max(when(col("indicator_id") == i, col("pollutant_index"))).alias(
                    f"level_{i}"
                )
                for i in levels
            ),
        )
    )
    n_worst = sum(
        level.eqNullSafe(col("overall")).cast("int") for level in levels.values()
    )
    pollutant_structs = [
        struct(
            lit(indicator).cast("bigint").alias("indicator_id"), level.alias("level")
        )
        for indicator, level in levels.items()
    ]
    unpivoted = hourly.withColumn("n_worst", n_worst).select(
        "*", inline(array(*pollutant_structs))
    )
    is_dominant = col("level") == col("overall")
    return (
        drop_null_rows(unpivoted, ["level"])
        .groupBy("station_id", "observation_type", "indicator_id")
        .agg(
            count("*").alias("n_hours"),
            count_if(is_dominant).alias("n_dominant"),
            count_if(is_dominant & (col("n_worst") == 1)).alias("n_sole"),
        )
    )


def scale_breakpoints(
    factor: float, breakpoints: Breakpoints = BREAKPOINTS
) -> Breakpoints:
    """Return the breakpoints with every threshold multiplied by ``factor``."""
    return {
        indicator: [limit * factor for limit in limits]
        for indicator, limits in breakpoints.items()
    }


def index_version_change(
    facts: DataFrame, versions: Mapping[str, Breakpoints], baseline: str
) -> DataFrame:
    """Compute index metrics per station for several breakpoint versions in a single pass.

    ``n_changed`` counts the paired hours whose measured index differs from that of the ``baseline`` version.
    """
    if baseline not in versions:
        raise ValueError(
            f"the baseline {baseline!r} is not one of the versions {list(versions)}"
        )
    version_ids = {name: version_id for version_id, name in enumerate(versions)}
    merged_breakpoints = {
        indicator: limits
        for version in versions.values()
        for indicator, limits in version.items()
    }
    graded = filter_gradable_facts(facts, merged_breakpoints).withColumns(
        {
            f"level_{version_id}": index_level("value", versions[name])
            for name, version_id in version_ids.items()
        }
    )
    hourly = graded.groupBy(*STATION_HOUR_KEY).agg(
        *(
            _max_level(f"level_{i}", obs_type).alias(f"{obs_type}_{i}")
            for i in version_ids.values()
            for obs_type in (MEASURED, FORECAST)
        )
    )
    version_structs = [
        struct(
            lit(name).alias("index_version"),
            col(f"{MEASURED}_{version_id}").alias("measured_index"),
            col(f"{FORECAST}_{version_id}").alias("forecast_index"),
        )
        for name, version_id in version_ids.items()
    ]
    paired = drop_null_rows(
        hourly.select("*", inline(array(*version_structs))), _INDEX_COLUMNS
    )
    is_unchanged = col("measured_index").eqNullSafe(
        col(f"{MEASURED}_{version_ids[baseline]}")
    )
    return paired.groupBy("index_version", "station_id").agg(
        count("*").alias("paired_hours"),
        mean_index("measured_index").alias("mean_measured_index"),
        mean_index("forecast_index").alias("mean_forecast_index"),
        index_match_rate().alias("match_pct"),
        count_if(~is_unchanged).alias("n_changed"),
    )
