"""Tests for publishing staged files, including interrupted runs and files left by earlier unloads."""

from __future__ import annotations

import pytest

from stowline.plans.unload.publish import publish

STAGED_FILES = {
    "month=1/a": "aaaa",
    "month=1/b": "bbbb",
    "month=2/c d%ä": "cccc",
    "month=2/empty": "",
}


def write(directory, contents):
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)
    return str(directory)


def read(directory):
    files = (
        path
        for path in directory.rglob("*")
        if path.is_file() and "_SUCCESS" not in path.name
    )
    return {str(path.relative_to(directory)): path.read_text() for path in files}


def test_restart_skips_copied_files_and_archives_superseded_files(spark, tmp_path):
    old_files = {
        "month=1/b": "BBBB",
        "month=1/.b.crc": "x",
        "month=2/c d%ä": "cc",
        "month=0/z": "",
    }
    target_dir = tmp_path / "final store"
    dirs = write(tmp_path / "staging", STAGED_FILES), write(
        target_dir, {**old_files, "_SUCCESS": ""}
    )

    assert publish(spark, *dirs, workers=2, max_files=2) == {"surplus": 1, "copied": 1}
    assert not (target_dir / "_SUCCESS").exists()
    assert publish(spark, *dirs, workers=3) == {"skipped": 1, "copied": 3}
    assert publish(spark, *dirs, workers=1) == {"skipped": 4}

    assert read(target_dir) == read(tmp_path / "staging") == STAGED_FILES
    assert (target_dir / "_SUCCESS").exists()
    archived_files = read(tmp_path / "final store.superseded")
    assert {
        name.split("/", 1)[1]: text for name, text in archived_files.items()
    } == old_files


def test_rejects_staging_directory_inside_target(spark, tmp_path):
    with pytest.raises(ValueError, match="lie apart"):
        publish(
            spark, write(tmp_path / "staging", STAGED_FILES), str(tmp_path), workers=1
        )
