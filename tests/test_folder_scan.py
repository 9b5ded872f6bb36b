"""Tests for listing and cataloging directory trees on disk. All files, including malformed ones, are synthetic."""

import os
from datetime import datetime

import pyarrow as pa
from commentlake.plans.folder_scan import rescan_folder, scan_folder
from commentlake.sources import folders, task_files
from tests.support import values

FILE_CONTENTS = {
    "a b [1] é%20.csv": b'text\n"two\nlines"\nsecond\n1,too many\n',
    "2026/03/05/.hidden (copy).csv": b"\xef\xbb\xbftext\r\n"
    + b"a long line that fills several blocks\r\n" * 3,
    "_old/empty.csv": b"",
    "_old/binary.csv": b"text\nfine\n" * 9 + b"\xff\n",
    "_old/other.CSV": b"text\nignored\n",
}


def write_sample_files(root):
    for age, (name, content) in enumerate(FILE_CONTENTS.items()):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (0, 50 - min(age, 2)))
    return str(root)


def test_scan_catalogs_all_csv_files_without_modifying_input(spark, tmp_path, folder):
    input_dir = write_sample_files(tmp_path / "tree")
    (tmp_path / "tree/dangling.csv").symlink_to("nowhere")
    (tmp_path / "tree/2026/circle").symlink_to(input_dir)
    listing_before = sorted(os.walk(input_dir))
    report = scan_folder(spark, input_dir, folder)
    assert values(
        report["catalog"], "place", "rel_path", "file_name", "size_bytes", "comments"
    ) == [
        (1, "a b [1] é%20.csv", "a b [1] é%20.csv", 35, 2),
        (2, "2026/03/05/.hidden (copy).csv", ".hidden (copy).csv", 126, 3),
        (3, "_old/binary.csv", "binary.csv", 92, 0),
        (4, "_old/empty.csv", "empty.csv", 0, 0),
        (5, "dangling.csv", "dangling.csv", None, 0),
    ]
    assert values(report["totals"]) == [(5, 5, 253, datetime(1970, 1, 1, 0, 0, 50))]
    assert values(report["unreadable"], "rel_path") == [
        ("_old/binary.csv",),
        ("dangling.csv",),
    ]
    assert sorted(os.walk(input_dir)) == listing_before


def test_rescan_skips_unchanged_files(spark, tmp_path, folder):
    root, (first_file, hidden_file, *_) = tmp_path / "tree", FILE_CONTENTS
    input_dir = write_sample_files(root)
    assert (
        values(
            rescan_folder(spark, input_dir, folder)["changes"],
            "change",
            "comments_before",
        )
        == [("added", None)] * 4
    )

    # Corrupt the file but preserve its size and mtime. If the rescan opened it, it would be reported as unreadable.
    (root / hidden_file).write_bytes(b"\xff" * len(FILE_CONTENTS[hidden_file]))
    os.utime(root / hidden_file, (0, 49))
    (root / first_file).rename(root / "moved.csv")
    (root / "_old/empty.csv").write_bytes(b"text\nfilled\n")
    report = rescan_folder(spark, input_dir, folder)
    assert values(report["changes"]) == [
        ("_old/binary.csv", "retried", 0, 0),
        ("_old/empty.csv", "modified", 0, 1),
        (first_file, "removed", 2, None),
        ("moved.csv", "added", None, 2),
    ]
    assert values(report["catalog"], "place", "rel_path", "comments") == [
        (1, "_old/empty.csv", 1),
        (2, "moved.csv", 2),
        (3, hidden_file, 3),
        (4, "_old/binary.csv", 0),
    ]
    assert values(report["unreadable"], "rel_path") == [("_old/binary.csv",)]


def test_scan_logs_when_folder_has_no_csv_files(spark, tmp_path, folder, caplog):
    (tmp_path / "tree/empty").mkdir(parents=True)
    assert values(scan_folder(spark, str(tmp_path / "tree"), folder)["totals"]) == [
        (0, 0, 0, None)
    ]
    assert "no CSV files" in caplog.text


def test_file_listing_does_not_run_on_driver(spark, tmp_path, monkeypatch):
    input_dir = write_sample_files(tmp_path)
    monkeypatch.setattr(task_files, "entries", None)
    assert values(folders.list_files(spark, input_dir), "file_path") == sorted(
        (name,) for name in FILE_CONTENTS
    )


def test_listing_flags_unreadable_folder(tmp_path):
    (batch,) = folders._list_folders(
        f"file:{tmp_path}", [pa.record_batch({"file_path": ["gone"]})]
    )
    assert batch.select(["file_path", "kind"]).to_pylist() == [
        {"file_path": "gone", "kind": "unreadable folder"}
    ]


def test_falls_back_to_spark_reader_when_tasks_cannot_access_files(
    spark, tmp_path, monkeypatch, caplog
):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep/a.csv").write_text("text\na")
    monkeypatch.setattr(task_files, "can_reach", lambda location: False)
    assert values(
        folders.read_files(spark, str(tmp_path)), "file_name", "file_text"
    ) == [("deep/a.csv", "text\na")]
    assert "hidden files are not seen" in caplog.text
