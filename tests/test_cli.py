"""End-to-end CLI tests, from a folder of synthetic snapshots to reports and predictions."""

import pytest

from commentlake.cli import main
from commentlake.plans.incremental import VideoEngagement
from commentlake.plans.loading import read_loaded_files
from commentlake.streaming.jobs import read_daily_sentiment
from tests.support import raw_comments, sample_tables_path, values


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout. ``@`` expands to the temp directory."""

    def run(command_line):
        main(
            command_line.replace("@", f"{tmp_path}/")
            .replace("SAMPLES", sample_tables_path("sf0.001"))
            .split()
        )
        return capsys.readouterr().out.strip()

    return run


def test_end_to_end_from_csv_to_predictions(spark, tmp_path, command):
    rows = [
        f"v{n % 2},{word} clip {n},1,2026-03-1{n}T10:00:00Z"
        for word in ("Great", "awful")
        for n in range(10)
    ]
    (tmp_path / "raw").mkdir()
    snapshot_path = tmp_path / "raw" / "comments_clip_20260310_120000.csv"
    snapshot_path.write_text(
        "\n".join(["video_id,text,like_count,published_at", *rows])
    )

    command("import-folder --input @raw --output @tables")
    command(
        "preprocess-snapshot --tables @tables --output @processed --lexicon SAMPLES --keyword clip"
    )
    assert "100.0" in command(
        "insights --processed @processed --output @insights --sentiments good --videos v1"
    )
    assert (
        spark.read.parquet(
            command("advanced --processed @processed --output @advanced") + "/top_words"
        ).count()
        == 3
    )
    command(
        "train --processed @processed --models @models --lexicon SAMPLES --compare NaiveBayes LSTM"
    )
    predictions_df = spark.read.parquet(
        command("predict --processed @processed --models @models")
    )
    assert values(predictions_df.groupBy("predicted_sentiment").count()) == [
        ("bad", 10),
        ("good", 10),
    ]

    command("load-inbox --input @raw --output @inbox")
    assert values(
        read_loaded_files(spark, f"{tmp_path}/inbox"), "status", "comments"
    ) == [("loaded", 20)]
    assert (
        spark.read.parquet(
            command("preprocess --input @inbox --output @processed")
        ).count()
        == 20
    )
    command(
        "stream daily --input @tables/raw_comments.parquet --output @daily --lexicon SAMPLES"
    )
    assert values(
        read_daily_sentiment(spark, f"{tmp_path}/daily"), "sum(comments)"
    ) == [(20,)]
    command(
        "deliver --input @tables/raw_comments.parquet --output @top --into engagement --number 1"
    )
    assert values(VideoEngagement(spark, f"{tmp_path}/top").read(), "total_likes") == [
        (10,),
        (10,),
    ]


def test_reports_folder_and_stored_table_changes(spark, tmp_path, command):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "comments.csv").write_text(
        "video_id,text,like_count\nv1,nice clip,3\n"
    )
    assert "added" in command("rescan-folder --input @raw --output @catalog")

    raw_comments(spark, {"text": "nice clip", "like_count": 3}).write.parquet(
        f"{tmp_path}/delivery"
    )
    command("deliver --input @delivery --output @current --into comments --number 1")
    assert "version 1" in command(
        "comment-changes --store @current --since 0 --output @changes"
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/changes"), "change", "like_count"
    ) == [("new", 3)]


def test_preprocesses_single_file_without_lexicon_tables(spark, tmp_path, command):
    (tmp_path / "one.csv").write_text(
        "text\nThese vid👍🏽eos aren't BAD\nwho are you\n", "utf-8"
    )
    processed_df = spark.read.parquet(
        command("preprocess --input @one.csv --output @processed")
    )
    assert values(processed_df, "cleaned_text") == [("video bad",)]


def test_scans_folder_loads_csv_and_derives_lemmas(spark, tmp_path, command):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/one.csv").write_text('text\n"two\nstories"\none,too many\n')
    assert "total_comments" in command("scan-folder --input @raw --output @catalog")
    assert (
        command("load-csv --input @raw/one.csv --output @loaded")
        == "1 records loaded, 1 rejected"
    )
    lemmas_df = spark.read.parquet(
        command("derive-lemmas --input @loaded --output @lemmas")
        + "/noun_lemmas.parquet"
    )
    assert values(lemmas_df) == [("stories", "story")]


def test_stepwise_commands_match_full_pipeline(spark, tmp_path, command):
    command("ingest --tables SAMPLES --output @raw --single-files")
    assert "batch=00000001" in command("snapshots --input @raw --output @manifest")
    command("preprocess --input @raw --output @processed")
    command("insights --processed @processed --output @insights")
    command("answers-to-stats --tables SAMPLES --output @stages")
    stepwise_df, pipeline_df = (
        spark.read.parquet(f"{tmp_path}/{path}/video_stats")
        for path in ("insights/*", "stages")
    )
    assert values(stepwise_df) == values(pipeline_df) != []


def test_collect_returns_all_comments_for_matching_videos(spark, tmp_path, command):
    command(
        "collect --tables SAMPLES --output @topics --keywords e nowhere --as-of 2026-04-29 --max-comments all"
    )
    keywords_df, comments_df = (
        spark.read.parquet(f"{tmp_path}/topics/*/{name}")
        for name in ("keywords", "comments")
    )
    (_, video_count, comment_count), unmatched_row = values(
        keywords_df, "keyword", "videos_found", "comments"
    )
    assert video_count > 0 and comment_count > 0 and unmatched_row == ("nowhere", 0, 0)
    assert values(comments_df, "row_no") == [(n + 1,) for n in range(comment_count)]
    assert (
        spark.read.json(
            f"{tmp_path}/topics/*/json/snapshot=comments_e_20260429_000000"
        ).count()
        == comment_count
    )


def test_query_writes_results(spark, tmp_path, command):
    command("query top_words --tables SAMPLES --output @words")
    assert spark.read.parquet(f"{tmp_path}/words").count() == 20


def test_missing_input_exits_with_error_message(command):
    with pytest.raises(SystemExit, match="There is no table"):
        command("insights --processed @nothing --output @insights")
