import mmap
import platform
from pathlib import Path

import pyarrow as pa
import pytest

from poolpulse.llm import tasks


def get_rss_megabytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20


def test_iter_chunks_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 10)
    batch = pa.record_batch({"text": ["abcd", "", "éfghi", "j" * 25, "k"]})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in tasks.iter_chunks([batch, batch[:0], batch[4:]])
    ]
    assert chunks == [["abcd", "", "éfghi"], ["j" * 25], ["k"], ["k"]]


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the allocator of glibc"
)
def test_completed_task_releases_fragmented_heap_memory():
    for _ in tasks.iter_chunks([pa.record_batch({"text": ["a"]})]):
        # Keep every 100th block alive so the allocator cannot trim the heap automatically.
        blocks = [bytes([n % 256]) * 50_000 for n in range(2000)]
        blocks = blocks[99::100]
        rss_during_task = get_rss_megabytes()
    assert get_rss_megabytes() < rss_during_task - 60
