"""Tests that shard writes are idempotent: retrying a failed task does not duplicate records."""

from types import SimpleNamespace

import pytest

from timepoint.llm.shards import ShardWriter


def test_task_retry_overwrites_files_from_failed_attempt(tmp_path, monkeypatch):
    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=lambda: 7)
    )

    def run_task_attempt(records) -> list[tuple]:
        with ShardWriter(
            tmp_path.as_uri(), ".bin", lambda _: b">", max_bytes=3
        ) as writer:
            return [writer.append(record) for record in records]

    with pytest.raises(TypeError):
        run_task_attempt([b"a", b"b", b"c", None])
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b">ab"]
    assert run_task_attempt([b"a", b"b", b"c"])[1:] == [
        ("part-000007-0000.bin", 2),
        ("part-000007-0001.bin", 1),
    ]
    assert [path.read_bytes() for path in sorted(tmp_path.iterdir())] == [b">ab", b">c"]
