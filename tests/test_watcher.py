"""Tests for file fingerprinting, polling, and the watcher's persisted state and notices."""

from hashlib import sha256

import pytest

from duewatch.jobs.sync import get_snapshot_store
from duewatch.jobs.watcher import fingerprint_state
from duewatch.operators.observations import detect_content_changes
from duewatch.plans import watcher, watcher_sql
from tests.helpers import (
    assert_matches_sql,
    ts_at,
    to_multiset,
    make_df,
    make_pull,
    stopped_at_write,
    write_tables,
)


def sha256_hex(content):
    return sha256(content).hexdigest()


def write_manifest(tmp_path, *paths, company=1):
    rows = [(company, ordinal, path) for ordinal, path in enumerate(paths)]
    return write_tables(tmp_path / "tables", watch_manifest=rows)


def test_change_is_detected_only_when_readable_digest_differs(spark):
    expected_changes = {
        "AA": [],
        "ABA": [1, 2],
        "A-A": [],
        "A-B": [2],
        "-A": [1],
        "--": [],
    }
    rows = [
        (
            10 * n + pos,
            1,
            1,
            "poll",
            digests,
            ts_at(3600 * pos),
            None if digest == "-" else digest,
        )
        for n, digests in enumerate(expected_changes)
        for pos, digest in enumerate(digests)
    ]
    changes_df = detect_content_changes(make_df(spark, "observations", rows * 2))
    assert to_multiset(changes_df, "path", "ts") == to_multiset(
        (digests, ts_at(3600 * pos))
        for digests, positions in expected_changes.items()
        for pos in positions
    )


def test_hashes_local_files_of_any_name_and_size(spark, tmp_path):
    folder = tmp_path / "drive-7" / "a b"
    (folder / "folder.xlsx").mkdir(parents=True)
    contents = {
        "_x": b"1",
        ".y": b"2",
        "[ç] 100%,*.gz": b"3",
        "empty": b"",
        "big": bytes(3 << 20),
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    (folder / "loop").symlink_to(folder / "loop")
    expected = {name: sha256_hex(content) for name, content in contents.items()}
    expected |= dict.fromkeys(["folder.xlsx", "loop", "gone", "_X"])

    data_dir = write_manifest(
        tmp_path, *(f"/a b/{name}" for name in expected), company=7
    )
    fingerprints_df = watcher.fingerprint_files(
        spark, data_dir, files=f"{tmp_path}/drive-{{company_id}}"
    )
    assert to_multiset(fingerprints_df, "path", "sha256") == to_multiset(
        (f"/a b/{n}", sha) for n, sha in expected.items()
    )


def test_polling_local_files_continues_from_startup_baseline(spark, tmp_path):
    data_dir = write_manifest(tmp_path, "/in/a", "/in/b", "/lost/c")
    drive = tmp_path / "drive"
    path_kwargs = {"output": str(tmp_path / "output"), "files": str(drive)}
    (drive / "in").mkdir(parents=True)
    (drive / "in/a").write_bytes(b"one")
    watcher.watcher_startup(spark, data_dir, **path_kwargs)
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/output/startup_notices"), "message"
    ) == to_multiset(
        [
            ("Pasta inexistente: /lost",),
            ("Arquivo ausente: b",),
            ("Arquivo ausente: c",),
            ("Observando: /in",),
        ]
    )
    assert watcher.poll_file_changes(spark, data_dir, **path_kwargs).isEmpty()

    (drive / "in/a").write_bytes(b"two")
    (drive / "in/b").write_bytes(b"")
    changes_df = watcher.poll_file_changes(spark, data_dir, **path_kwargs)
    assert to_multiset(
        changes_df, "old_sha256", "new_sha256", "message"
    ) == to_multiset(
        [
            (sha256_hex(b"one"), sha256_hex(b"two"), "Mudança em: a"),
            (None, sha256_hex(b""), "Mudança em: b"),
        ]
    )


def test_startup_without_folders_falls_back_to_polling_and_notifies_once(
    spark, tmp_path
):
    data_dir = write_tables(write_manifest(tmp_path, "/lost/c"), file_crawls=[])
    for _ in range(2):
        startup_df = watcher.watcher_startup(spark, data_dir, str(tmp_path))
    assert to_multiset(startup_df, "mode") == to_multiset([("polling",)])
    notices_df = spark.read.parquet(f"{tmp_path}/startup_notices")
    assert notices_df.filter("message = 'Polling iniciado'").count() == 1


@pytest.mark.parametrize("table", ["polled_changes/batch_no=5", "fingerprints/2_5_2"])
def test_polling_resumes_after_interrupted_write(spark, odd_dir, tmp_path, table):
    with stopped_at_write(table):
        watcher.poll_file_changes(spark, odd_dir, str(tmp_path))
    assert fingerprint_state(spark, str(tmp_path)).current().crawl_no == 3
    changes_df = watcher.poll_file_changes(spark, odd_dir, str(tmp_path))
    assert_matches_sql(changes_df, odd_dir, watcher_sql.POLLED_CHANGES)


def test_diff_persists_next_state(spark, odd_dir, tmp_path):
    diff_df = watcher.diff_fingerprints(spark, odd_dir, str(tmp_path))
    state_df = fingerprint_state(spark, str(tmp_path)).latest()
    assert to_multiset(state_df) == to_multiset(
        diff_df, "company_id", "path", "next_sha256"
    )


def test_diff_replaces_state_when_late_rows_arrive_for_same_crawl(spark, tmp_path):
    crawls = [(1, 1, "/a", False, 1, b"a"), (1, 2, "/b", False, 1, b"b")]
    for landed_rows in (crawls, [*crawls, (1, 2, "/a", False, 1, b"new")]):
        watcher.diff_fingerprints(
            spark, write_tables(tmp_path, file_crawls=landed_rows), str(tmp_path)
        )
    assert to_multiset(fingerprint_state(spark, str(tmp_path)).latest()) == to_multiset(
        [(1, "/a", sha256_hex(b"new")), (1, "/b", sha256_hex(b"b"))]
    )


def test_editing_local_file_triggers_one_refresh(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        write_manifest(tmp_path, "/a"), api_pages=make_pull(1, ts_at(0), "Ana")
    )
    output_dir = f"{tmp_path}/output"
    watched_file = tmp_path / "a"

    def poll():
        path_kwargs = dict(output=output_dir, files=str(tmp_path))
        return watcher.poll_and_refresh(
            spark, data_dir, **path_kwargs, start=ts_at(0), keep_pending=True
        )

    intermediates_dir = tmp_path / "intermediates"
    monkeypatch.setattr(
        "duewatch.workspace._shared_folder", lambda spark: str(intermediates_dir)
    )
    watched_file.write_bytes(b"one")
    assert poll().isEmpty()
    watched_file.write_bytes(b"two")
    with stopped_at_write("notices/batch_no=2"):
        poll()
    assert to_multiset(poll()) == to_multiset(
        [(1, ts_at(40), 1, 1, "success", ts_at(0), 1, 10)]
    )
    assert to_multiset(
        get_snapshot_store(spark, output_dir).read(), "Nome"
    ) == to_multiset([("Ana",)])
    assert to_multiset(
        spark.read.parquet(f"{output_dir}/observations"), "ts", "changed"
    ) == to_multiset([(ts_at(0), False), (ts_at(30), True), (ts_at(60), False)])
    assert to_multiset(
        spark.read.parquet(f"{output_dir}/notices"), "message"
    ) == to_multiset(
        [("Mudança em: a",), ("Atualização detectada",), ("Atualização concluída",)]
    )
    assert list(intermediates_dir.iterdir()) == []


def test_rerun_does_not_duplicate_notices(spark, odd_dir, tmp_path):
    for _ in range(2):
        notices_df = watcher.watcher_notifications(spark, odd_dir, str(tmp_path))
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/notices"), *notices_df.columns
    ) == to_multiset(notices_df)
