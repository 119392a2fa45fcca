"""Queries that parse, validate and impute the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
)

from filmframe.functions.dates import (
    duration_minutes,
    parse_release_date,
    split_release_text,
)
from filmframe.functions.missing import count_nulls
from filmframe.functions.numbers import coerce_number
from filmframe.operators.columns import replace_missing_with_null, split_by_null, tokens
from filmframe.operators.forest_imputation import (
    ForestSettings,
    holdout_errors,
    impute_categories,
    impute_numbers,
    with_forest_estimate,
)
from filmframe.operators.imputation import FillValues, fill_by_batch
from filmframe.operators.joins import lookup
from filmframe.operators.outliers import SCREENED_COLUMNS, SigmaRule
from filmframe.operators.profiling import infer_types, new_values
from filmframe.operators.ranking import with_row_number
from filmframe.operators.records import (
    deduplicate_records,
    with_completeness,
    with_dollar_amounts,
    with_guide_columns,
)
from filmframe.operators.vocabulary import FrequencyRule
from filmframe.plans import audit, cleaning
from filmframe.runtime import materialize, new_scratch_path
from filmframe.schemas import (
    CLEAN_COLUMNS,
    LIST_COLUMNS,
    NUMERIC_COLUMNS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
)
from filmframe.sources.catalog import read_catalog, read_records
from filmframe.sources.tables import (
    read_input,
    materialize_table,
    write_table,
    write_tables,
)

COERCED_COLUMNS = (
    "year",
    "rating",
    "votes",
    "critic_reviews",
    "budget",
    "gross_worldwide",
)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "titles_raw")


def _materialize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_table(read_records(spark, data_dir), "typed_records")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each raw column is numeric or categorical from all of its values."""
    return infer_types(replace_missing_with_null(_raw(spark, data_dir)), RAW_COLUMNS)


def dedupe_raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw rows, keeping the first occurrence."""
    return deduplicate_records(_raw(spark, data_dir))


def null_missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the collector's missing-value placeholders in the raw rows with nulls."""
    return replace_missing_with_null(_raw(spark, data_dir))


def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the duration and runtime of each raw row into minutes."""
    minutes = (
        duration_minutes(col(name)).alias(f"{name}_minutes")
        for name in ("duration", "runtime")
    )
    return _raw(spark, data_dir).select("row_id", *minutes)


def parse_money_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the budget, worldwide gross and profit of each raw row in whole dollars."""
    return with_dollar_amounts(
        _raw(spark, data_dir).select("row_id", "budget", "gross_worldwide")
    )


def split_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw ``release_date`` into date text, location and a parsed date."""
    date_text, location = split_release_text(col("release_date"))
    parts = _raw(spark, data_dir).select(
        "row_id", date_text.alias("release_text"), location.alias("place")
    )
    return parts.withColumn("release_day", parse_release_date(col("release_text")))


def coerce_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce :data:`COERCED_COLUMNS` to numbers by stripping everything except digits and decimal points."""
    coerced = (coerce_number(col(name)).alias(name) for name in COERCED_COLUMNS)
    return _raw(spark, data_dir).select("row_id", *coerced)


def flatten_parental_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parental guide text of each raw row into 15 typed columns."""
    return with_guide_columns(_raw(spark, data_dir).select("row_id", "parental_guide"))


def unpack_title_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nine list columns into one row per name, genre or location, with its list position."""
    return tokens(_raw(spark, data_dir), LIST_COLUMNS, ids=["row_id"])


def type_raw_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the deduplicated records without imputation, and write the ``complete`` and ``incomplete`` tables."""
    records = materialize_table(
        with_completeness(read_records(spark, data_dir)), "typed_records"
    )
    complete, incomplete = split_by_null(records, CLEAN_COLUMNS)
    tables = write_tables(
        output_dir or new_scratch_path(spark, "typed"),
        complete=complete,
        incomplete=incomplete,
    )
    return tables["complete"].union(tables["incomplete"])


def sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values in complete records that are more than three standard deviations from their column mean."""
    records = with_completeness(read_records(spark, data_dir))
    candidates = materialize(
        records.select("row_id", "title_id", "is_complete", *SCREENED_COLUMNS)
    )
    outliers = SigmaRule.fit(candidates).violations(candidates)
    return outliers.select(
        "row_id", "column_name", "title_id", "value", "mean_value", "sd_value"
    )


def _impute_and_count(records: DataFrame, imputer: FillValues) -> DataFrame:
    n_null = count_nulls(list(imputer.learned))
    return imputer.transform(records.withColumn("n_filled", n_null)).withColumn(
        "n_filled", col("n_filled") - n_null
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of the deduplicated records, imputing nulls with the column mean."""
    records = materialize(
        read_records(spark, data_dir).select("row_id", *NUMERIC_COLUMNS)
    )
    return _impute_and_count(records, FillValues.fit(records, numbers=NUMERIC_COLUMNS))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns of the deduplicated records, imputing nulls with the column mode."""
    records = materialize(read_records(spark, data_dir).select("row_id", *TEXT_COLUMNS))
    return _impute_and_count(records, FillValues.fit(records, texts=TEXT_COLUMNS))


def impute_by_batch(
    spark: SparkSession, data_dir: str, batch_size: int = 1000
) -> DataFrame:
    """Impute the incomplete records in consecutive batches, using per-batch means and modes."""
    _, incomplete = split_by_null(_materialize_records(spark, data_dir), CLEAN_COLUMNS)
    imputed = fill_by_batch(
        incomplete, "row_id", NUMERIC_COLUMNS, TEXT_COLUMNS, batch_size
    )
    return imputed.select("row_id", "batch_no", *CLEAN_COLUMNS)


def impute_metascore_forest(
    spark: SparkSession, data_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each record's observed metascore, random forest estimate and final value."""
    records = with_forest_estimate(
        _materialize_records(spark, data_dir), "metascore", settings=forest
    )
    return records.select(
        "row_id",
        col("metascore").cast("double").alias("observed"),
        "estimate",
        coalesce("metascore", "estimate").alias("metascore"),
        (isnull("metascore") & isnotnull("estimate")).alias("was_imputed"),
    )


def impute_numeric_forests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Impute each numeric column with its own random forest, write ``filled`` and return the imputed values."""
    targets = ["metascore", *(name for name in NUMERIC_COLUMNS if name != "metascore")]
    imputation = impute_numbers(
        _materialize_records(spark, data_dir), targets, settings=forest
    )
    write_table(
        imputation.filled, output_dir or new_scratch_path(spark, "imputation"), "filled"
    )
    return imputation.cells.select(
        "row_id", "column_name", "value", "column_sd", "train_rmse"
    )


def impute_category_forests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Impute each text column with a classifier or its mode, write ``filled`` and return the imputed values."""
    imputation = impute_categories(
        _materialize_records(spark, data_dir), TEXT_COLUMNS, settings=forest
    )
    write_table(
        imputation.filled, output_dir or new_scratch_path(spark, "imputation"), "filled"
    )
    return imputation.cells.select(
        "row_id", "column_name", "method", "value", "mode_share", "train_accuracy"
    )


def new_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in newly collected records that are absent from the catalog, per text column."""
    return new_values(
        read_records(spark, data_dir), read_catalog(spark, data_dir), TEXT_COLUMNS
    )


def clean_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the cleaning job and return every written record with its outcome."""
    tables = cleaning.write_clean_tables(
        _raw(spark, data_dir), output_dir or new_scratch_path(spark, "cleaning"), forest
    )
    return cleaning.with_outcomes(
        {outcome: tables[name] for outcome, name in cleaning.OUTCOME_TABLES.items()}
    )


def clean_genre_counts(
    spark: SparkSession, data_dir: str, rule: FrequencyRule = FrequencyRule()
) -> DataFrame:
    """Count occurrences and distinct titles for each frequent genre after cleaning."""
    cleaned = cleaning.clean_columns(_raw(spark, data_dir), ["title_id", "genre"])
    return (
        tokens(cleaned, ["genre"], ids=["title_id"])
        .groupBy(col("token").alias("genre"))
        .agg(count("*").alias("n"), count_distinct("title_id").alias("n_titles"))
        .filter(col("n") >= rule.threshold(cleaned.count()))
    )


def imputation_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit mean and mode imputation, and return the density curves before and after."""
    raw = _raw(spark, data_dir)
    cleaned = cleaning.clean_columns(
        raw, [*audit.AUDITED_NUMERIC_COLUMNS, *audit.AUDITED_TEXT_COLUMNS]
    )
    return audit.audit_imputation(
        raw, cleaned, output_dir or new_scratch_path(spark, "audit")
    )["density"]


def audit_clean_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the cleaning job and compare its ``combined`` table with the raw table, column by column."""
    raw = _raw(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "audit")
    cleaning.write_clean_tables(raw, output_dir, forest)
    return audit.audit_cleaning_run(raw, output_dir, output_dir)["summary"]


def imputation_holdout_error(
    spark: SparkSession,
    data_dir: str,
    forest: ForestSettings = ForestSettings(),
    holdout_interval: int = 5,
) -> DataFrame:
    """Compare random forest imputation with a constant baseline for each column.

    One in every ``holdout_interval`` titles is held out for evaluation.
    """
    records = _materialize_records(spark, data_dir)
    titles = with_row_number(
        records.select("title_id").dropna().distinct(), ["title_id"], "title_no"
    )
    joined = lookup(
        records,
        titles.filter(col("title_no") % holdout_interval == 0),
        ["title_id"],
        "row_id",
    )
    targets = [name for name in CLEAN_COLUMNS if name != "title_id"]
    return holdout_errors(
        joined.withColumn("held_out", isnotnull("title_no")), targets, settings=forest
    )
