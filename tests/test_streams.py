"""Streams over a folder of dropped files: equal to batch answers, across restarts and replays."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tessera.streaming import word_counts
from tests.tables import T0

LINES = pa.schema([("file", pa.string()), ("line_no", pa.int32()), ("arrived", pa.timestamp("us")),
                   ("line", pa.string())])


def _drop(folder, name, table, when):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}.parquet"
    pq.write_table(table, path)
    os.utime(path, (when, when))


def _people_file(folder, i, lines, at):
    t = pa.Table.from_pydict({"file": [f"people/p{i}.txt"] * len(lines), "line_no": list(range(1, len(lines) + 1)),
                              "arrived": [at] * len(lines), "line": lines}, schema=LINES)
    _drop(folder, f"part-{i:03d}", t, 1_700_000_000 + i)


def _forget_last_commit(ckpt):
    """Makes the query replay its last batch, as after a crash before the commit was logged."""
    commits = sorted(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    last = commits[-1]
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")


def test_socket_source_is_built_without_connecting(spark):
    # Only the plan is built; nothing is started, so no connection is made.
    lines = word_counts.socket_lines(spark, "localhost", 9)
    assert lines.isStreaming and lines.columns == ["file", "arrived", "line"]
    counts = word_counts.windowed_counts(word_counts.tokens(lines, "words", " "), "1 second")
    assert counts.isStreaming and counts.columns == ["window_start", "window_end", "word", "count"]


def test_every_line_of_a_feed_counts_by_second(spark, tmp_dir):
    from tests.tables import text_lines
    text_lines(tmp_dir, {"words/a.txt": ["x y x"], "other.log": ["x  z "]}, {"words/a.txt": T0, "other.log": T0})
    assert {r.word: r["count"] for r in word_counts.socket_word_count(spark, tmp_dir).collect()} == {"x": 3, "y": 1, "": 1, "z": 1}
