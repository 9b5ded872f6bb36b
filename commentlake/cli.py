"""Command-line interface with one subcommand per job. Cluster settings come from ``spark-submit`` or Spark defaults."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from commentlake.functions.literals import string_array
from commentlake.lexicon import BASIC_ENGLISH, Lexicon, load_lexicon
from commentlake.ml.classifiers import CLASSIFIERS, ForestSettings
from commentlake.ml.lstm import LSTM, NetworkSettings
from commentlake.ml.models import LexiconMismatchError
from commentlake.ml.vocabulary import VOCABULARY_SIZE
from commentlake.operators.filters import CommentFilter
from commentlake.plans import (
    end_to_end,
    incremental,
    loading,
    prediction,
    preprocessing,
    reports,
    training,
)
from commentlake.plans.collection import SearchLimits, collect_comments
from commentlake.plans.csv_files import load_csv_file
from commentlake.plans.folder_scan import rescan_folder, scan_folder
from commentlake.plans.ingestion import (
    current_snapshots,
    ingest_runs,
    read_current_snapshots,
)
from commentlake.plans.inputs import latest_processed, read_comments
from commentlake.plans.lemmas import derive_lemmas
from commentlake.plans.run_catalog import write_run_catalog
from commentlake.queries import (
    cleaning,
    dashboard,
    features,
    files,
    ingestion,
    models,
    discover_queries,
)
from commentlake.session import build_session
from commentlake.sources import folders, storage
from commentlake.sources.tables import (
    COMMENT_COLUMNS,
    MissingColumnsError,
    read_table,
    read_table_stream,
)
from commentlake.streaming import fresh, jobs

QUERIES = discover_queries(ingestion, files, cleaning, dashboard, features, models)

# Maps each streaming job to its source table.
_STREAM_SOURCE_TABLES = {
    "pages": "thread_pages",
    "clean": "raw_comments",
    "dedup": "raw_comments",
    "latest": "raw_comments",
    "daily": "raw_comments",
    "fresh": "raw_comments",
    "verdicts": "typed_texts",
}

_ARGUMENTS = {
    "--tables": {
        "required": True,
        "help": "folder of source tables, each named <table>.parquet",
    },
    "--input": {"required": True, "help": "table, CSV file or folder to read"},
    "--processed": {
        "required": True,
        "help": "a processed table, or a folder of runs of which the newest is taken",
    },
    "--output": {"required": True, "help": "location to write to"},
    "--lexicon": {
        "help": "folder of stop_words, noun_lemmas and emoji_ranges; by default basic English lists"
    },
    "--models": {"default": "models", "help": "folder of saved models"},
    "--keyword": {"default": "all", "help": "names the processed table"},
    "--snapshot": {"help": "file_path of the snapshot to take in place of the latest"},
    "--decode-html": {
        "action": "store_true",
        "help": "decode tags and entities before cleaning",
    },
    "--format": {"choices": ["csv", "json"], "default": "csv"},
    "--into": {
        "required": True,
        "choices": ["comments", "processed", "engagement"],
        "help": "kind of stored table",
    },
    "--number": {"required": True, "type": int, "help": "number of the delivery"},
    "--sentiments": {"nargs": "+", "choices": ["good", "bad", "neutral"]},
    "--videos": {"nargs": "+", "help": "video ids"},
    "--first-day": {"type": date.fromisoformat},
    "--last-day": {"type": date.fromisoformat},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to report on, in UTC; by default now",
    },
    "--compare": {
        "nargs": "+",
        "choices": [*CLASSIFIERS, LSTM],
        "default": CLASSIFIERS,
        "help": "models to train",
    },
    "--fit-on-train-only": {
        "action": "store_true",
        "help": "keep test rows out of vocabulary and scaling",
    },
    "--forest-rows": {
        "type": int,
        "default": ForestSettings.max_training_rows,
        "help": "most rows to fit a forest on",
    },
    "--forest-depth": {"type": int, "default": ForestSettings.depth},
    "--forest-bins": {"type": int, "default": ForestSettings.bins},
    "--lstm-shards": {
        "type": int,
        "default": NetworkSettings.shards,
        "help": "fewest tasks that train the LSTM",
    },
    "--keywords": {
        "required": True,
        "nargs": "+",
        "help": "what to search the videos for",
    },
    "--days-back": {"type": int, "default": SearchLimits.days_back},
    "--max-videos": {
        "type": int,
        "default": SearchLimits.max_videos,
        "help": "per keyword",
    },
    "--max-comments": {
        "type": lambda value: None if value == "all" else int(value),
        "default": SearchLimits.max_comments,
        "help": "per video, or 'all'",
    },
    "--file-id": {"type": int, "help": "the one snapshot to report on"},
    "--terms": {
        "type": int,
        "default": VOCABULARY_SIZE,
        "help": "size of the TF-IDF vocabulary",
    },
    "--single-files": {
        "action": "store_true",
        "help": "write each snapshot as one named file, not a folder of parts",
    },
    "--with-records": {
        "action": "store_true",
        "help": "save the records of the snapshots in place of their list",
    },
    "--cleaned": {
        "action": "store_true",
        "help": "the file is a processed one, with cleaned_text",
    },
    "--store": {
        "required": True,
        "help": "the table of current comments that deliveries are merged into",
    },
    "--since": {
        "required": True,
        "type": int,
        "help": "the version that the reader has; 0 is the empty table",
    },
    "--until": {
        "type": int,
        "help": "the version to bring the reader to; by default the latest",
    },
    "--lateness-days": {
        "type": float,
        "default": fresh.ALLOWED_LATENESS.days,
        "help": "how late a comment may come",
    },
    "--every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "stream": {"choices": list(_STREAM_SOURCE_TABLES)},
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed API responses into raw snapshots."""
    ingest_runs(spark, args.tables, args.output, single_files=args.single_files)


def _save_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Save the listing or the records of the current snapshots from ingested runs."""
    if not storage.exists(spark, args.input):
        raise FileNotFoundError(f"There is no folder {args.input}")
    if args.with_records:
        df = read_current_snapshots(spark, args.input, args.format)
    else:
        df = current_snapshots(spark, args.input)
    storage.write_table_atomically(df, args.output).show()


def _collect_comments(spark: SparkSession, args: Namespace) -> None:
    """Search videos by keyword and write their latest stored comments to snapshots."""
    keywords_df = spark.sql(f"SELECT explode({string_array(args.keywords)}) AS keyword")
    limits = SearchLimits(args.days_back, args.max_videos, args.max_comments)
    outputs = collect_comments(
        keywords_df, args.tables, args.output, args.as_of or datetime.now(UTC), limits
    )
    outputs["keywords"].select("keyword", "videos_found", "comments", "snapshot").show(
        truncate=False
    )


def _run_stats_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, preprocessing and per-video statistics, resuming an interrupted run."""
    end_to_end.run_video_stats_pipeline(
        spark, args.tables, args.output, _lexicon(spark, args)
    )


def _import_folder(spark: SparkSession, args: Namespace) -> None:
    """Build the raw_comments and snapshot_files tables from a folder of CSV snapshots."""
    loading.import_folder(spark, args.input, args.output)


def _scan_folder(spark: SparkSession, args: Namespace) -> None:
    """Recursively catalog the CSV snapshots in a folder."""
    scan_folder(spark, args.input, args.output)["totals"].show()


def _rescan_folder(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh the latest catalog of a folder, reading only changed files."""
    rescan_folder(spark, args.input, args.output)["changes"].groupBy(
        "change"
    ).count().show()


def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a single CSV file of any size into a table."""
    result = load_csv_file(spark, args.input, args.output, processed=args.cleaned)
    print(f"{result.records_loaded} records loaded, {result.records_rejected} rejected")


def _load_inbox(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV and JSON snapshots from a folder into a single table."""
    loading.load_inbox(folders.read_files(spark, args.input), args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table as CSV or JSON files."""
    export_fn = loading.export_csv if args.format == "csv" else loading.export_json
    print(export_fn(spark.read.parquet(args.input), args.output))


def _preprocess(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and clean a raw table or CSV file."""
    lexicon = _lexicon(spark, args)
    run = preprocessing.preprocess_table(
        spark, args.input, args.output, lexicon, args.keyword, args.decode_html
    )
    print(run.location)


def _preprocess_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and clean the specified snapshot, defaulting to the latest."""
    files_df, raw_df = (
        read_table(spark, args.tables, name)
        for name in ("snapshot_files", "raw_comments")
    )
    lexicon = _lexicon(spark, args)
    print(
        preprocessing.preprocess_snapshot(
            files_df, raw_df, args.output, lexicon, args.keyword, args.snapshot
        ).location
    )


def _preprocess_backlog(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and clean each unprocessed snapshot independently."""
    raw_df = read_table(spark, args.tables, "raw_comments")
    preprocessing.preprocess_backlog(raw_df, args.output, _lexicon(spark, args))


def _preprocess_daily(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and clean snapshots grouped by day, with one run per day."""
    files_df, raw_df = (
        read_table(spark, args.tables, name)
        for name in ("snapshot_files", "raw_comments")
    )
    print(
        *preprocessing.preprocess_daily(
            files_df, raw_df, args.output, _lexicon(spark, args)
        ),
        sep="\n",
    )


def _derive_lemmas(spark: SparkSession, args: Namespace) -> None:
    """Write a table of noun lemmas for the words in the input comments."""
    print(
        derive_lemmas(
            read_comments(spark, args.input, required=["text"]),
            _lexicon(spark, args),
            args.output,
        ).folder
    )


def _preview_merge(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a merge of a raw batch into the current comments table and save the changes."""
    changes_df = incremental.CurrentComments(spark, args.store).preview(
        _read_incoming_batch(spark, args)
    )
    storage.write_table_atomically(changes_df, args.output).groupBy(
        "change"
    ).count().show()


def _diff_comments(spark: SparkSession, args: Namespace) -> None:
    """Save the diff between two versions of the current comments table."""
    table = incremental.CurrentComments(spark, args.store)
    end_version = table.version() if args.until is None else args.until
    storage.write_table_atomically(
        table.changes(args.since, end_version), args.output
    ).groupBy("change").count().show()
    print(f"These changes lead to version {end_version}")


def _merge_batch(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of raw rows into the target table."""
    batch_df = _read_incoming_batch(spark, args)
    if args.into == "comments":
        incremental.CurrentComments(spark, args.output).merge(batch_df)
    elif args.into == "processed":
        incremental.ProcessedComments(spark, args.output, _lexicon(spark, args)).add(
            batch_df, args.number
        )
    else:
        incremental.VideoEngagement(spark, args.output).refresh(
            batch_df, f"delivery-{args.number}"
        )


def _write_insights(spark: SparkSession, args: Namespace) -> None:
    """Write summary metrics, daily time series and video statistics, optionally filtered."""
    comment_filter = CommentFilter(
        args.sentiments, args.videos, args.first_day, args.last_day
    )
    reports.write_insights(
        _read_processed_comments(spark, args), args.output, comment_filter
    )["headline"].show()


def _write_advanced_analytics(spark: SparkSession, args: Namespace) -> None:
    """Write top words, the sentiment heatmap and the engagement ranking."""
    print(
        reports.write_advanced(
            _read_processed_comments(spark, args), args.output
        ).folder
    )


def _write_snapshot_dashboards(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard tables for one or all snapshots in a processed backlog."""
    comment_filter = CommentFilter(
        args.sentiments, args.videos, args.first_day, args.last_day
    )
    print(
        reports.write_snapshot_dashboards(
            _read_processed_comments(spark, args),
            args.output,
            args.file_id,
            comment_filter,
        ).folder
    )


def _write_filter_lookup(spark: SparkSession, args: Namespace) -> None:
    """Precompute summary metrics for every combination of video, day and sentiment filters."""
    print(
        reports.write_filter_lookup(
            _read_processed_comments(spark, args), args.output
        ).folder
    )


def _catalog_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Write the catalog of snapshot files."""
    files_df, raw_df = (
        read_table(spark, args.tables, name)
        for name in ("snapshot_files", "raw_comments")
    )
    reports.write_file_explorer(
        files_df, raw_df, args.output, args.as_of or datetime.now(UTC)
    )["snapshot_totals"].show()


def _catalog_runs(spark: SparkSession, args: Namespace) -> None:
    """Write the catalog of stored preprocessing runs."""
    write_run_catalog(spark, args.input, args.output, args.as_of or datetime.now(UTC))[
        "totals"
    ].show()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and compare sentiment models, and save the best."""
    forest_settings = ForestSettings(
        args.forest_rows, args.forest_depth, args.forest_bins
    )
    network_settings = NetworkSettings(shards=args.lstm_shards)
    options = training.TrainingOptions(
        args.compare,
        args.fit_on_train_only,
        args.terms,
        forest_settings,
        network_settings,
    )
    lexicon = _lexicon(spark, args)
    training.train_on_latest(
        spark, args.processed, args.models, lexicon, options
    ).comparison().show()


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Score a processed table with the saved model and write the predictions alongside it."""
    print(prediction.predict_latest(spark, args.processed, args.models))


def _analyze_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Classify the typed_texts table with the saved model, or with the rule-based classifier if no model exists."""
    texts_df = read_table(spark, args.tables, "typed_texts")
    lexicon = _lexicon(spark, args)
    storage.write_table_atomically(
        prediction.analyze_texts(texts_df, lexicon, args.models).verdicts, args.output
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as Parquet files land in the input folder."""
    stream_df = read_table_stream(spark, args.input, _STREAM_SOURCE_TABLES[args.stream])
    lexicon = _lexicon(spark, args)
    start_fn, *job_args = {
        "pages": [jobs.start_page_flattening],
        "clean": [jobs.start_cleaning, lexicon],
        "dedup": [jobs.start_text_dedup],
        "latest": [jobs.start_latest_comments],
        "daily": [jobs.start_daily_sentiment, lexicon],
        "fresh": [fresh.start_fresh_feed, timedelta(days=args.lateness_days)],
        "verdicts": [jobs.start_verdicts, lexicon, args.models],
    }[args.stream]
    start_fn(stream_df, args.output, *job_args, every=args.every).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the source tables and save its result."""
    storage.write_table_atomically(
        QUERIES[args.query](spark, args.tables), args.output
    ).show()


def _lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    return load_lexicon(spark, args.lexicon) if args.lexicon else BASIC_ENGLISH


def _read_incoming_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.input).select("row_id", "file_id", *COMMENT_COLUMNS)


def _read_processed_comments(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_comments(
        spark, latest_processed(spark, args.processed), required=["cleaned_text"]
    )


_FILTER_OPTIONS = "--sentiments --videos --first-day --last-day"
_MODEL_SIZE_OPTIONS = "--terms --forest-rows --forest-depth --forest-bins --lstm-shards"
_COMMANDS = {
    "ingest": (_ingest, "--tables --output --single-files"),
    "snapshots": (_save_snapshots, "--input --output --with-records --format"),
    "collect": (
        _collect_comments,
        "--tables --output --keywords --as-of --days-back --max-videos --max-comments",
    ),
    "answers-to-stats": (_run_stats_pipeline, "--tables --output --lexicon"),
    "import-folder": (_import_folder, "--input --output"),
    "scan-folder": (_scan_folder, "--input --output"),
    "rescan-folder": (_rescan_folder, "--input --output"),
    "load-csv": (_load_csv, "--input --output --cleaned"),
    "load-inbox": (_load_inbox, "--input --output"),
    "export": (_export, "--input --output --format"),
    "preprocess": (_preprocess, "--input --output --lexicon --keyword --decode-html"),
    "preprocess-snapshot": (
        _preprocess_snapshot,
        "--tables --output --lexicon --keyword --snapshot",
    ),
    "preprocess-backlog": (_preprocess_backlog, "--tables --output --lexicon"),
    "preprocess-daily": (_preprocess_daily, "--tables --output --lexicon"),
    "derive-lemmas": (_derive_lemmas, "--input --output --lexicon"),
    "preview-delivery": (_preview_merge, "--input --store --output"),
    "comment-changes": (_diff_comments, "--store --since --until --output"),
    "deliver": (_merge_batch, "--input --output --lexicon --into --number"),
    "insights": (_write_insights, f"--processed --output {_FILTER_OPTIONS}"),
    "snapshot-dashboards": (
        _write_snapshot_dashboards,
        f"--processed --output --file-id {_FILTER_OPTIONS}",
    ),
    "advanced": (_write_advanced_analytics, "--processed --output"),
    "filter-lookup": (_write_filter_lookup, "--processed --output"),
    "explore": (_catalog_snapshots, "--tables --output --as-of"),
    "catalog-runs": (_catalog_runs, "--input --output --as-of"),
    "train": (
        _train,
        f"--processed --models --lexicon --compare --fit-on-train-only {_MODEL_SIZE_OPTIONS}",
    ),
    "predict": (_predict, "--processed --models"),
    "analyze": (_analyze_sentiment, "--tables --output --lexicon --models"),
    "stream": (
        _run_stream,
        "stream --input --output --lexicon --models --lateness-days --every",
    ),
    "query": (_run_query, "query --tables --output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each handler's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        prog="commentlake", description="Comment analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a one-line error on a missing input or column, path conflict or lexicon mismatch."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("commentlake").setLevel(logging.INFO)
    try:
        with storage.temporary_tables():
            args.run(SparkSession.getActiveSession() or build_session(), args)
    except (
        FileNotFoundError,
        FileExistsError,
        MissingColumnsError,
        LexiconMismatchError,
    ) as error:
        raise SystemExit(f"commentlake: {error}") from error
