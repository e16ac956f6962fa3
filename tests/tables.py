"""Writes small literal tables as ``<dir>/<name>.parquet``, the layout the jobs read."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def write_table(data_dir: str, name: str, table: pa.Table) -> None:
    pq.write_table(table, f"{data_dir}/{name}.parquet")


def text_lines(data_dir: str, files: dict[str, list[str]], arrived: dict[str, dt.datetime] | None = None,
               name: str = "text_lines") -> None:
    """One row per line of each file, numbered from 1; every file arrives at one time."""
    rows = {"file": [], "line_no": [], "arrived": [], "line": []}
    for i, (path, lines) in enumerate(files.items()):
        at = (arrived or {}).get(path, T0 + dt.timedelta(seconds=7 * i))
        for n, line in enumerate(lines, start=1):
            rows["file"].append(path)
            rows["line_no"].append(n)
            rows["arrived"].append(at)
            rows["line"].append(line)
    schema = pa.schema([("file", pa.string()), ("line_no", pa.int32()), ("arrived", pa.timestamp("us")),
                        ("line", pa.string())])
    write_table(data_dir, name, pa.Table.from_pydict(rows, schema=schema))


def social_graph(data_dir: str, edges=None) -> None:
    """Six people and eight weighted follow edges (a small invented graph)."""
    members = pa.table({
        "member_id": pa.array([1, 2, 3, 4, 5, 6], pa.int64()),
        "name": ["Uma", "Vic", "Wes", "Xia", "Yan", "Zoe"],
        "age": pa.array([34, 22, 61, 45, 38, 29], pa.int32()),
    })
    edges = edges or [(1, 3, 6), (1, 4, 2), (2, 1, 3), (3, 5, 9), (4, 3, 1), (4, 6, 4), (5, 1, 2), (5, 4, 7)]
    follows = pa.table({
        "src": pa.array([e[0] for e in edges], pa.int64()),
        "dst": pa.array([e[1] for e in edges], pa.int64()),
        "weight": pa.array([e[2] for e in edges], pa.int32()),
    })
    write_table(data_dir, "members", members)
    write_table(data_dir, "follows", follows)
