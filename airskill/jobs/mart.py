"""Write the star schema and publish it as views with stable names for SQL users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, split, unix_date

from airskill.domain import LOCAL_ZONE
from airskill.functions.levels import index_level_sql
from airskill.functions.times import from_epoch_hour
from airskill.jobs.merge import upsert_partitions
from airskill.jobs.scores import get_current_metrics
from airskill.operators.facts import upsert_facts
from airskill.operators.index import index_match, overall_index, pollutant_index
from airskill.operators.series import build_pairs, filter_local_dates
from airskill.operators.verification import forecast_metrics, hourly_error
from airskill.schemas import FACT_COLUMNS
from airskill.sources.tables import PartitionedTable
from airskill.sources.warehouse import Warehouse

INDEX_LEVEL_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION index_level(indicator_id BIGINT, value DOUBLE) RETURNS INT
RETURN {index_level_sql()}"""

NETWORK_HOURS_SQL = """
WITH hours AS (
    SELECT ts_hour, indicator_id, count(*) AS n_stations, avg(abs_error) AS mae, avg(diff) AS bias,
           CASE WHEN min(forecast_value) < max(forecast_value) AND min(measured_value) < max(measured_value)
                THEN try_divide(covar_pop(forecast_value, measured_value),
                                sqrt(var_pop(forecast_value) * var_pop(measured_value))) END AS r,
           min(struct(0 - measured_value AS lowest_first, station_id, measured_value, forecast_value)) AS peak
    FROM fact_air_quality_comparison
    WHERE diff IS NOT NULL
      AND floor(unix_seconds(from_utc_timestamp(ts_hour, :zone)) / 86400)
          BETWEEN unix_date(date(:first_date)) AND unix_date(date(:last_date))
    GROUP BY ts_hour, indicator_id)
SELECT ts_hour, hours.indicator_id, indicator_name, n_stations, mae, bias,
       CASE WHEN abs(r) > 1 THEN signum(r) ELSE r END AS correlation,
       peak.station_id AS peak_station_id, station_name AS peak_station_name,
       peak.measured_value AS peak_measured, peak.forecast_value AS peak_forecast,
       index_level(hours.indicator_id, peak.measured_value) AS peak_index
FROM hours
LEFT JOIN dim_indicator ON dim_indicator.indicator_id = hours.indicator_id
LEFT JOIN dim_station ON dim_station.station_id = peak.station_id"""


def build_mart_relations(
    facts_df: DataFrame, dim_station: DataFrame, dim_indicator: DataFrame
) -> dict[str, DataFrame]:
    """Return the mart's three tables and six analysis views, keyed by SQL name."""
    pairs_df = build_pairs(facts_df, as_view=True)
    return {
        "dim_station": dim_station,
        "dim_indicator": dim_indicator,
        "fact_air_quality_observation": facts_df.select(FACT_COLUMNS),
        "fact_pollutant_index": pollutant_index(facts_df),
        "fact_air_quality_comparison": pairs_df,
        "fact_air_quality_metrics": forecast_metrics(pairs_df),
        "fact_hourly_error": hourly_error(pairs_df),
        "fact_air_quality_index": overall_index(facts_df),
        "fact_index_match": index_match(facts_df),
    }


def write_mart(
    warehouse: Warehouse,
    facts_df: DataFrame,
    dim_station: DataFrame,
    dim_indicator: DataFrame,
) -> None:
    """Overwrite both dimensions and upsert the facts."""
    warehouse.dim_station.replace(dim_station)
    warehouse.dim_indicator.replace(dim_indicator)
    table = warehouse.hourly_facts
    updates_df = facts_df.select(FACT_COLUMNS)
    if table.is_written():
        upsert_partitions(
            warehouse,
            table.partitions_of(updates_df),
            lambda existing_df: upsert_facts(existing_df, updates_df, with_change=True),
        )
    else:
        table.replace(updates_df.withColumn("observed_at", lit(None)))


def _days_in_period(
    fact_table: PartitionedTable, start: date | None, end: date | None
) -> list[str]:
    """List the period's UTC day partitions. Local time is ahead of UTC, so the day before ``start`` is included."""
    days = (
        day
        for day in fact_table.partitions()
        if not start or day >= str(start - timedelta(1))
    )
    return [day for day in days if not end or day <= str(end)]


def _read_facts_with_hour_pruning(
    fact_table: PartitionedTable, start: date | None, end: date | None
) -> DataFrame:
    """Read a period's facts so that a downstream filter on ``ts_hour`` prunes the day partitions.

    The facts are semi-joined to the 24 hours of each stored day, which drops no rows. Catalyst propagates any filter
    on the hour to this lookup table and uses the remaining rows for dynamic partition pruning. The lookup table is
    broadcast because it has at most 8,784 rows per year, regardless of the number of stations.
    """
    days = _days_in_period(fact_table, start, end)
    facts_df = filter_local_dates(
        fact_table.scan(days if start or end else None), start, end
    )
    if _days_in_period(fact_table, start, end) != days:
        # Retry after a concurrent merge: the read would include its updates but miss its new partitions.
        return _read_facts_with_hour_pruning(fact_table, start, end)
    day_col = explode(split(lit(" ".join(days)), " ").try_cast("array<date>")).alias(
        "day"
    )
    hours_df = fact_table.spark.range(24, numPartitions=1).select("id", day_col)
    hours_df = hours_df.select(
        "day", from_epoch_hour(unix_date("day") * 24 + col("id")).alias("ts_hour")
    )
    return facts_df.join(broadcast(hours_df), ["day", "ts_hour"], "left_semi").select(
        FACT_COLUMNS
    )


def publish_mart(
    warehouse: Warehouse, start: date | None = None, end: date | None = None
) -> list[str]:
    """Create or replace temporary views of the stored mart, and return their names.

    The views are a snapshot of the current tables and can be queried with ``spark.sql(text, args)``. A filter on
    ``ts_hour`` prunes the fact partitions. Given an inclusive range of local dates, all views, including the error
    metrics, cover only that range. Otherwise, per-series metrics come from the weekly scores wherever those are
    up to date. Also registers the SQL function ``index_level(indicator_id, value)``.
    """
    facts_df = _read_facts_with_hour_pruning(warehouse.hourly_facts, start, end)
    relations = build_mart_relations(
        facts_df, warehouse.dim_station.read(), warehouse.dim_indicator.read()
    )
    if not (start or end):
        relations["fact_air_quality_metrics"] = get_current_metrics(
            warehouse, as_view=True
        )
    for name, relation in relations.items():
        relation.createOrReplaceTempView(name)
    warehouse.spark.sql(INDEX_LEVEL_FUNCTION_SQL)
    return list(relations)


def query_network_hours(
    spark: SparkSession,
    start: date | None = None,
    end: date | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Query the published mart for forecast accuracy across all stations, per hour and indicator.

    The error metrics and cross-station ``correlation`` use complete pairs only; the correlation is null if either side
    is constant. The peak is the pair with the highest measured value, with ties broken by lowest station id. Only
    partitions that overlap the local dates from ``start`` to ``end`` are read; None leaves that end unbounded.
    """
    period = {
        "first_date": (start or date.min).isoformat(),
        "last_date": (end or date.max).isoformat(),
    }
    return spark.sql(NETWORK_HOURS_SQL, {"zone": zone, **period})
