"""Counting what ids have in common, against brute force."""

import collections
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.operators import overlap
from tessera.plans import cards
from tests.tables import write_table


def test_most_shared_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(overlap, "SLICE", 30)  # the first ids are counted in several blocks
    monkeypatch.setattr(overlap, "PER_BLOCK", 50)
    r = random.Random(4)
    held = sorted({(r.randrange(80), int(60 * r.random() ** 3)) for _ in range(900)})
    size, lists = collections.Counter(i for _, i in held), collections.defaultdict(list)
    for via, i in held:
        lists[via].append(i)
    shared = collections.Counter((a, b) for ids in lists.values() for a in ids for b in ids if a != b)
    score = lambda n, a, b: n / (a + b - n)

    rows = spark.createDataFrame([(via, i, size[i], 3) for via, i in held], "via long, id long, size long, keep int")
    items = rows.select("via", F.col("id").alias("item"), F.col("size").alias("item_size"))
    got = collections.defaultdict(dict)
    for row in overlap.most_shared(rows, items, score).collect():
        assert row.item not in got[row.id] and (row["size"], row.item_size) == (size[row.id], size[row.item])
        got[row.id][row.item] = row.shared

    assert max(size.values()) > 30 > min(size.values())
    for a in size:
        want = sorted((-score(n, a_n, size[b]), b, n) for (x, b), n in shared.items() if x == a for a_n in [size[a]])
        if size[a] <= 30:  # only the best leave their block
            want = want[:3]
        assert got[a] == {b: n for _, b, n in want}


def test_long_lists_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(overlap, "PIECE", 10)
    entries = np.array([0, 1, 2, 3, 4, 1, 2, 3, 3, 4, 0, 2, 3, 4], np.int32)
    begins, lengths = np.array([0, 5, 8, 10]), np.array([5, 3, 2, 4])
    found, shared = overlap._tally(entries, begins, lengths, 6)
    assert dict(zip(found.tolist(), shared.tolist(), strict=True)) == {0: 2, 1: 2, 2: 3, 3: 4, 4: 3}


def test_a_card_of_many_merchants_makes_no_table_of_pairs(spark, tmp_dir, capfd):
    """Similar merchants are found without a row for each pair of a long list."""
    codes = [f"m{i:03}" for i in range(60)]
    write_table(tmp_dir, "card_ratings", pa.table({"card_no": ["long"] * 60 + ["short"] * 2, "mchnt_cd": codes + codes[:2], "rating": [1.0] * 62}))
    found = cards.similar_merchants(spark, tmp_dir, n=2)
    found.explain("extended")
    assert "posexplode" not in capfd.readouterr().out
    got = {(r.mchnt_cd, r["rank"]): (r.similar_cd, r.shared_cards, r.similarity) for r in found.collect()}
    assert len(got) == 120
    assert got["m000", 1] == ("m001", 2, 1.0) and got["m000", 2] == ("m002", 1, 0.5)
    assert got["m059", 1] == ("m002", 1, 1.0) and got["m059", 2] == ("m003", 1, 1.0)
