"""Run a film-catalogue job on a folder of Parquet tables."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmframe.plans.audit import audit_cleaning_run
from filmframe.plans.cleaning import read_combined, write_clean_tables
from filmframe.plans.collection import FRONTIER, RAW, collect_titles
from filmframe.plans.deliveries import import_raw_csv, load_exports
from filmframe.plans.end_to_end import run_all_stages, stage_report
from filmframe.plans.exploration import write_exploration_tables
from filmframe.plans.feature_ranking import write_feature_ranking
from filmframe.plans.feature_report import write_feature_report
from filmframe.plans.features import VIF_THRESHOLD, read_selected, write_feature_tables
from filmframe.plans.genres import (
    EPS_VALUES,
    MIN_SAMPLES_VALUES,
    write_density_clusters,
    write_genre_clusters,
)
from filmframe.plans.handoffs import load_csv_table, read_clean_csv, read_selected_csv
from filmframe.plans.page_audit import write_page_audit
from filmframe.plans.repair import repair_records
from filmframe.plans.search import SearchUnfinished, model_path
from filmframe.plans.training import (
    FULL_SEARCH,
    QUICK_SEARCH,
    four_models,
    train_models,
)
from filmframe.runtime import build_session
from filmframe.schemas import FEATURE_COLUMNS, INPUT_TABLES, SchemaError
from filmframe.sources.catalog import read_catalog, read_features
from filmframe.sources.csv_folder import CsvFolder
from filmframe.sources.tables import read_input, read_table, table_path
from filmframe.streaming.batches import read_file_stream
from filmframe.streaming.cleaning import CleaningStream
from filmframe.streaming.collection import FrontierStream, TitleStream
from filmframe.streaming.monitoring import LatestRatingsStream, ProgressStream
from filmframe.streaming.scoring import ScoringStream

# Maps each streaming job to the input table that defines the schema of its source files.
_STREAMED_TABLES = {
    "frontier": "listing_pages",
    "titles": "title_pages",
    "ratings": "title_pages",
    "progress": "title_pages",
    "cleaning": "titles_raw",
    "scoring": "title_features",
}


def _run_collect(spark: SparkSession, args: Namespace) -> None:
    """Append raw records for the pending titles whose pages are stored."""
    collect_titles(
        spark, args.input, args.output, args.quota, count_ready_only=True
    ).progress.show()


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing values in the raw records from the stored pages."""
    raw_df, pages_df = (
        read_input(spark, args.input, name) for name in (RAW, "title_pages")
    )
    repair_records(raw_df, pages_df, args.output)["repairs"].groupBy().sum(
        "n_gaps", "n_filled"
    ).show()


def _run_audit_pages(spark: SparkSession, args: Namespace) -> None:
    """Report fetch and extraction success rates by day and field."""
    report_df = write_page_audit(
        read_input(spark, args.input, "title_pages"), args.output
    )["extraction_report"]
    report_df.groupBy("kind", "field_name").min("share").orderBy(
        "kind", "field_name"
    ).show(40, truncate=False)


def _run_exports(spark: SparkSession, args: Namespace) -> None:
    """Load delivered CSV exports and quarantine malformed lines."""
    tables = load_exports(read_input(spark, args.input, "export_lines"), args.output)
    tables["quarantine"].groupBy("reason").count().show()


def _run_from_csv(spark: SparkSession, args: Namespace) -> None:
    """Initialize the raw table from the CSV file or folder of raw records given by --input."""
    print(
        f"{RAW}: {import_raw_csv(spark, args.input, args.output, args.encoding).count()} rows"
    )


def _run_load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load any CSV file with a header, given by --input, into a table keyed by record position."""
    required_schema = StructType.fromDDL(args.columns) if args.columns else StructType()
    load_csv_table(
        spark, args.input, args.output, args.table, required_schema, args.encoding
    ).printSchema()


def _run_to_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a table as a folder of CSV files with headers, overwriting any previous export."""
    df = read_table(spark, table_path(args.input, args.table))
    CsvFolder(spark, f"{args.output}/{args.table}.csv", df.schema).replace(df)


def _run_clean(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate, cast and filter the raw records, and impute missing values."""
    for name, df in write_clean_tables(
        read_input(spark, args.input, RAW), args.output
    ).items():
        print(f"{name}: {df.count()} rows")


def _run_audit(spark: SparkSession, args: Namespace) -> None:
    """Compare the raw records in --input with what 'clean' wrote to --output."""
    audit_cleaning_run(read_input(spark, args.input, RAW), args.output, args.output)[
        "summary"
    ].show()


def _read_titles(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv:
        return read_clean_csv(spark, args.input, ranks_as_text=not args.cleaned)
    return (read_combined if args.cleaned else read_catalog)(spark, args.input)


def _run_explore(spark: SparkSession, args: Namespace) -> None:
    """Profile the catalogue and write the report tables."""
    write_exploration_tables(_read_titles(spark, args), args.output)["profile"].show(
        40, truncate=False
    )


def _run_features(spark: SparkSession, args: Namespace) -> None:
    """Encode the catalogue, drop collinear features and scale the rest."""
    tables = write_feature_tables(
        _read_titles(spark, args), args.output, args.vif_threshold, not args.approximate
    )
    tables["inflation_factors"].show()


def _run_rank(spark: SparkSession, args: Namespace) -> None:
    """Rank all candidate features by their importance in a rating model."""
    write_feature_ranking(_read_titles(spark, args), args.output).show(
        40, truncate=False
    )


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Write histograms, densities and the k-means elbow curve for the output of 'features'."""
    write_feature_report(spark, args.input, args.output)["elbow"].drop("centres").show()


def _run_cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster the catalogue by genre, with k-means and with DBSCAN."""
    catalog_df = _read_titles(spark, args)
    write_density_clusters(catalog_df, args.output, args.eps, args.min_samples)
    write_genre_clusters(catalog_df, args.output)["cluster_examples"].show(
        30, truncate=False
    )


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Tune, compare and save the rating models. Reruns skip completed fits."""
    if args.csv:
        df, feature_cols = read_selected_csv(spark, args.input)
    elif args.selected:
        df, feature_cols = read_selected(spark, args.input)
    else:
        df = read_features(spark, args.input)
        feature_cols = FEATURE_COLUMNS
    families = four_models(*args.families) if args.two_boosters else args.families
    try:
        train_models(
            df, args.output, families, feature_cols, args.max_fits
        ).metrics.show(truncate=False)
    except SearchUnfinished as error:
        read_table(spark, table_path(args.output, "search_progress")).show()
        print(error)


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Collect, clean, build features and train, skipping the stages that are up to date."""
    run_all_stages(spark, args.input, args.output, args.families)
    stage_report(spark, args.output).show()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job that reads from a landing folder."""
    stream_df = read_file_stream(
        spark,
        args.landing,
        INPUT_TABLES[_STREAMED_TABLES[args.job]],
        args.files_per_batch,
    )
    match args.job:
        case "frontier":
            job = FrontierStream(
                spark, args.output, read_input(spark, args.input, FRONTIER)
            )
        case "titles" | "progress":
            static_dfs = (
                read_input(spark, args.input, name) for name in (FRONTIER, RAW)
            )
            job = (TitleStream if args.job == "titles" else ProgressStream)(
                spark, args.output, *static_dfs
            )
        case "ratings":
            job = LatestRatingsStream(spark, args.output)
        case "cleaning":
            job = CleaningStream.filling_from(
                read_catalog(spark, args.input), args.output
            )
        case _:
            job = ScoringStream(spark, args.output, model_path(args.input, args.model))
    job.start(stream_df, args.interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input",
            default=".",
            help="folder of the input tables (default: the current one)",
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("collect", _run_collect).add_argument(
        "--quota", type=int, help="append at most this many titles"
    )
    add_command("repair", _run_repair)
    add_command("audit-pages", _run_audit_pages)
    add_command("exports", _run_exports)
    load = add_command("load-csv", _run_load_csv)
    load.add_argument("table", help="name of the table to write")
    load.add_argument(
        "--columns", help='required columns, such as "title_id string, rating double"'
    )
    for command in (load, add_command("from-csv", _run_from_csv)):
        command.add_argument("--encoding", default="UTF-8", help="such as ISO-8859-1")
    add_command("to-csv", _run_to_csv).add_argument(
        "table", help="such as combined or selected"
    )
    add_command("clean", _run_clean)
    add_command("audit", _run_audit)
    features = add_command("features", _run_features)
    features.add_argument(
        "--vif-threshold",
        type=float,
        default=VIF_THRESHOLD,
        help="factor at which a feature goes",
    )
    features.add_argument(
        "--approximate", action="store_true", help="scale by sketched quantiles"
    )
    cluster = add_command("cluster", _run_cluster)
    cluster.add_argument(
        "--eps", type=float, nargs="+", default=EPS_VALUES, help="DBSCAN radii"
    )
    cluster.add_argument(
        "--min-samples",
        type=int,
        nargs="+",
        default=MIN_SAMPLES_VALUES,
        help="DBSCAN densities",
    )
    for command in (
        features,
        cluster,
        add_command("explore", _run_explore),
        add_command("rank", _run_rank),
    ):
        command.add_argument(
            "--cleaned",
            action="store_true",
            help="read the output of 'clean', not title_catalog",
        )
        command.add_argument(
            "--csv",
            action="store_true",
            help="--input is that table as a CSV file or folder",
        )
    add_command("report", _run_report)
    train = add_command("train", _run_train)
    train.add_argument(
        "--csv",
        action="store_true",
        help="--input is a CSV file or folder of features and ratings",
    )
    train.add_argument(
        "--selected",
        action="store_true",
        help="read the output of 'features', not title_features",
    )
    train.add_argument(
        "--two-boosters",
        action="store_true",
        help="search the boosted trees with two seeds",
    )
    train.add_argument(
        "--max-fits",
        type=int,
        help="stop after this many fits; the next run goes on from there",
    )
    for command in (train, add_command("all", _run_all)):
        command.add_argument(
            "--quick",
            dest="families",
            action="store_const",
            const=QUICK_SEARCH,
            default=FULL_SEARCH,
            help="search small tree models, which takes minutes instead of hours",
        )
    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=_STREAMED_TABLES)
    stream.add_argument("--landing", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--interval",
        help='such as "1 minute"; without it, stop once the folder is worked off',
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files in one micro-batch"
    )
    stream.add_argument(
        "--model",
        default="boosted_trees",
        help="for scoring: a model that training saved in --input",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("filmframe").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, SchemaError) as error:
        raise SystemExit(f"filmframe: {error}") from error
