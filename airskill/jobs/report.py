"""Build the full forecast report for the selected stations, pollutants and period."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from airskill.operators import index, quality, reports, segments, verification
from airskill.operators.series import Selection, build_pairs
from airskill.schemas import SERIES_KEY
from airskill.session import materialize, run_concurrently
from airskill.sources.layers import read_selected_facts, read_tables


def write_station_report(
    spark: SparkSession, data_dir: str, output_dir: str, selection: Selection
) -> DataFrame:
    """Write each section's data as Parquet under a new ``output_dir``, and return each page's summary metrics.

    There is one page per known series with a pair in the period. Error metrics cover a series' full history,
    and the index covers all pollutants at its station, so narrowing the selection only removes pages.
    """
    stations_df, indicators_df, test_results_df = read_tables(
        spark, data_dir, "dim_station", "dim_indicator", "test_results"
    )
    read_facts = partial(read_selected_facts, spark, data_dir)
    pairs_df = materialize(
        build_pairs(read_facts(Selection(selection.stations, selection.indicator_ids)))
    )
    station_facts_df = read_facts(selection.with_all_indicators())
    boundaries = segments.observed_boundaries(read_facts(Selection()))
    sections = {
        "pollutant_series": reports.pollutant_series(selection.in_period(pairs_df)),
        "level_segments": segments.level_segments(
            selection.in_period(pairs_df), boundaries
        ),
        "hourly_error": verification.hourly_error(pairs_df),
        "index_series": index.index_series(station_facts_df),
        "quality_status": quality.quality_status(test_results_df),
    }
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, f"{output_dir}/{name}")
            for name, df in sections.items()
        ],
    )
    written_sections = {
        name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in sections.items()
    }

    def count_by_series(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(*SERIES_KEY).agg(count("*").alias(alias))

    pages_df = (
        count_by_series(written_sections["pollutant_series"], "period_pairs")
        .join(count_by_series(pairs_df, "n_pairs"), SERIES_KEY)
        .join(verification.forecast_metrics(pairs_df), SERIES_KEY, "left")
        .join(
            count_by_series(written_sections["level_segments"], "n_segments"),
            SERIES_KEY,
            "left",
        )
        .join(index.index_kpis(station_facts_df), "station_id", "left")
        .join(
            stations_df.select(
                "station_id", reports.station_label().alias("station_label")
            ),
            "station_id",
        )
        .join(
            indicators_df.select(
                "indicator_id", reports.indicator_label().alias("indicator_label")
            ),
            "indicator_id",
        )
    )
    return pages_df.select(
        *SERIES_KEY,
        "station_label",
        "indicator_label",
        "n_pairs",
        "period_pairs",
        "mae",
        "bias",
        "correlation",
        when(isnotnull("mae"), reports.correlation_verdict(col("correlation"))).alias(
            "correlation_verdict"
        ),
        reports.bias_verdict(col("bias")).alias("bias_verdict"),
        "latest_index",
        "mean_index",
        "match_pct",
        "n_segments",
        written_sections["quality_status"]
        .agg(F.max("failed_checks"))
        .scalar()
        .alias("failed_checks"),
    ).fillna(0, ["n_segments", "failed_checks"])
