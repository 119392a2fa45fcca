"""Audits of how cleaning and imputation changed the raw records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from filmframe.operators.columns import cast_to_double, cells
from filmframe.operators.distributions import density_curves
from filmframe.operators.profiling import new_values
from filmframe.operators.records import parse_raw_rows
from filmframe.plans.cleaning import read_combined
from filmframe.runtime import run_concurrently, create_small_df
from filmframe.schemas import CLEAN_COLUMNS, RANK_COLUMNS, RAW_COLUMNS, TEXT_COLUMNS
from filmframe.sources.tables import materialize_table, write_table, write_tables

AUDITED_NUMERIC_COLUMNS = ("year", "critic_reviews", "metascore", "rating", "votes")
# Text columns that pass through cleaning unchanged, so their values are comparable.
AUDITED_TEXT_COLUMNS = tuple(
    name for name in TEXT_COLUMNS if name in RAW_COLUMNS and name != "release_date"
)
BEFORE, AFTER, FILLED = STAGES = ("before", "after", "filled")


def audit_imputation(
    raw: DataFrame, cleaned: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Compare all raw rows with the cleaned records and write three reports.

    ``density`` contains the density curves of :data:`AUDITED_NUMERIC_COLUMNS` before and after cleaning.
    ``new_values`` lists the values of :data:`AUDITED_TEXT_COLUMNS` found only in the cleaned records.
    ``column_changes`` lists the columns that cleaning drops or adds.
    """
    return _write_reports(
        parse_raw_rows(raw),
        cleaned,
        AUDITED_NUMERIC_COLUMNS,
        AUDITED_TEXT_COLUMNS,
        output_dir,
    )


def audit_cleaning_run(
    raw: DataFrame, cleaned_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Audit the ``combined`` table of a cleaning run, including scores imputed by random forest.

    Writes the :func:`audit_imputation` reports, extended to the ID and rank columns and with both density
    curves evaluated on the raw data's grid. Also writes a per-column ``summary``: the count, mean and
    standard deviation of the raw, cleaned and imputed values, the number of new text values, and the
    maximum difference between the curves as a fraction of the raw curve's peak.
    """
    spark = raw.sparkSession
    numeric_columns = [*AUDITED_NUMERIC_COLUMNS, *RANK_COLUMNS]
    text_columns = ["title_id", *AUDITED_TEXT_COLUMNS]
    after = read_combined(spark, cleaned_dir)
    before = materialize_table(
        parse_raw_rows(raw).select("row_id", *numeric_columns, *text_columns),
        "typed_rows",
    )
    reports = _write_reports(
        before, after, numeric_columns, text_columns, output_dir, col("stage") == BEFORE
    )

    new_value_counts = (
        reports["new_values"].groupBy("column_name").agg(count("*").alias("n_new"))
    )
    points = (
        reports["density"]
        .groupBy("column_name", "point_no")
        .pivot("stage", [BEFORE, AFTER])
        .max("density")
    )
    density_gap = try_divide(
        F.max(F.abs(col(BEFORE) - col(AFTER))), F.max(BEFORE)
    ).alias("density_gap")
    summary = create_small_df(
        spark, zip([*text_columns, *numeric_columns]), "column_name string"
    )
    for metrics in (
        _compute_moments(before, after, numeric_columns, text_columns),
        new_value_counts,
        points.groupBy("column_name").agg(density_gap),
    ):
        summary = summary.join(metrics, "column_name", "left")
    summary = summary.select(
        "column_name",
        *(coalesce(f"{stage}_n", lit(0)).alias(f"n_{stage}") for stage in STAGES),
        when(col("column_name").isin(text_columns), coalesce("n_new", lit(0))).alias(
            "n_new"
        ),
        *(
            col(f"{stage}_{stat}").alias(f"{stat}_{stage}")
            for stage in STAGES
            for stat in ("mean", "sd")
        ),
        "density_gap",
    )
    return reports | {"summary": write_table(summary, output_dir, "audit_summary")}


def _write_reports(
    before: DataFrame,
    after: DataFrame,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
    output_dir: str,
    grid_filter: Column | None = None,
) -> dict[str, DataFrame]:
    all_stages = before.select(lit(BEFORE).alias("stage"), *numeric_columns).union(
        after.select(lit(AFTER), *numeric_columns)
    )
    changes = [(name, "raw") for name in RAW_COLUMNS if name not in CLEAN_COLUMNS]
    changes += [(name, "cleaned") for name in CLEAN_COLUMNS if name not in RAW_COLUMNS]
    density, reports = run_concurrently(
        before.sparkSession,
        lambda: write_table(
            density_curves(
                all_stages, numeric_columns, by=["stage"], grid_of=grid_filter
            ),
            output_dir,
            "density",
        ),
        lambda: write_tables(
            output_dir,
            new_values=new_values(after, before, text_columns),
            column_changes=create_small_df(
                before.sparkSession, changes, "column_name string, only_in string"
            ),
        ),
    )
    return reports | {"density": density}


def _compute_moments(
    before: DataFrame,
    after: DataFrame,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
) -> DataFrame:
    """Compute the count, mean and standard deviation per column and stage.

    Text columns are reduced to non-null markers before the join and are only counted.
    """
    columns = [*numeric_columns, *text_columns]
    non_null_markers = [when(isnotnull(name), 0.0).alias(name) for name in text_columns]
    before, after = (
        cast_to_double(
            df.select("row_id", *numeric_columns, *non_null_markers), numeric_columns
        )
        for df in (before, after)
    )
    missing_flags = before.select(
        "row_id", struct(*(isnull(name).alias(name) for name in columns)).alias("gap")
    )
    imputed_values = [when(col("gap")[name], col(name)) for name in columns]
    all_stages = (
        before.select(lit(BEFORE).alias("stage"), *columns)
        .union(after.select(lit(AFTER), *columns))
        .union(after.join(missing_flags, "row_id").select(lit(FILLED), *imputed_values))
    )
    numeric_value = when(col("column_name").isin(numeric_columns), col("value"))
    aggs = (
        count("value").alias("n"),
        avg(numeric_value).alias("mean"),
        stddev_samp(numeric_value).alias("sd"),
    )
    return (
        cells(all_stages, columns, ["stage"])
        .groupBy("column_name")
        .pivot("stage", list(STAGES))
        .agg(*aggs)
    )
