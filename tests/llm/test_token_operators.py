"""Token ids, tokenizer alignment and centroid clusters against plain Python.

All texts and vectors are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import centroids, pieces, token_alignment, token_ids

SCHEMA = "doc_id long, text string, id string, `a.b` string, word string, ids string"
BLANKS = " \t\n\r\v\f\x1c\x1f\x85\xa0 ᠎ ​   　"
TEXTS = [None, "", " ", "  ", "one", " one  two ", "It's 12,000 o'clock... — “now”", "tab\tand\nlines \r\n end", "<|endoftext|> a <|endoftext|>b <s> </s>",
         "▁ marked", "Ünï côdé 漢字 かな 🙂🙃 é", "x" * 3000, " ".join(f"w{i % 700}," for i in range(5_000)), "one", "one", "null\x00byte"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(3)
    strange = ["".join(r.choice(BLANKS * 2 + "ab1.,'é—漢" + " " * 20) for _ in range(60)) for _ in range(40)]
    rows = [(i if i != 7 else None, t, "x", "y", "z", "i") for i, t in enumerate(TEXTS + strange)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).repartition(3)


def test_ids_are_those_of_whole_texts(docs, library, monkeypatch):
    expected = Counter((r.doc_id, tuple(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    for size in (token_ids.BLOCK, 40):  # all texts in one block of words, and in many
        monkeypatch.setattr(token_ids, "BLOCK", size)
        encoded = token_ids.encode_corpus(docs, path("byte_bpe_50k.json"))
        assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == expected
    decoded = encoded.select("doc_id", token_ids.decode_ids(encoded, F.col("ids"), path("byte_bpe_50k.json")).alias("text"), token_ids.ids_sha256("ids"))
    assert Counter((r[0], r[1]) for r in decoded.collect()) == Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert {r[2] for r in decoded.where("doc_id = 0").collect()} == {hashlib.sha256(b"").hexdigest()}
    assert token_ids.encode_corpus(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_decoding_of_any_ids(spark, library):
    broken = library.encode("漢", add_special_tokens=False).ids[:1]  # the first bytes of a character alone
    rows = spark.createDataFrame([(0, None), (1, []), (2, broken), (3, [50256, -1, 10**6])], "i int, ids array<int>")
    got = dict(map(tuple, rows.select("i", token_ids.decode_ids(rows, F.col("ids"), path("byte_bpe_50k.json"))).collect()))
    assert got == {0: "", 1: "", 2: library.decode(broken, skip_special_tokens=False), 3: "<|endoftext|>"}


def test_words_join_to_their_texts():
    words, bounds = pieces.cut_words(pa.array(["a b", None, "", " c  d e ", "f"]))
    assert words.to_pylist() == [b"a", b" b", b" c  d", b" e ", b"f"] and bounds.tolist() == [0, 2, 2, 2, 4, 5]


def aligned(library, names, model, text):
    """Tokens of both sides, linked pairs and groups of one text, byte by byte."""
    a = [(i, names[i]) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
    whole = (" " + text).encode()
    if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return None
    over_a, over_b = ([k for k, (_, x) in enumerate(side) for _ in x] for side in (a, b))
    links = sorted(set(zip(over_a, over_b, strict=True)))
    groups, last = [([], [])], None
    for place, (i, j) in enumerate(zip(over_a, over_b, strict=True)):
        if last and i != last[0] and j != last[1]:
            groups.append(([], []))
        for side, (known, k, tokens) in enumerate(((over_a, i, a), (over_b, j, b))):
            if not place or known[place - 1] != k:
                groups[-1][side].append(str(tokens[k][0]))
        last = (i, j)
    return len(a), len(b), len(groups), [(a[i][0], b[j][0]) for i, j in links], ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)


def test_alignment_matches_brute_force(docs, library, monkeypatch):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    names = pieces.byte_pieces(library.to_str()).to_pylist()
    plain = library.from_str(library.to_str())
    plain.encode_special_tokens = True
    found = [(r.doc_id, aligned(plain, names, model, r.text) if r.text else None) for r in docs.collect()]
    held = Counter(pair for _, one in found if one for pair in set(one[3]))
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    expected = Counter((i, 0, 0, 0, 0, 0, 0, "") if one is None else (
        i, *one[:3], len(one[3]), sum(held[p] == best[p[0]] for p in one[3]), sum(held[p] for p in one[3]), hashlib.sha256(one[4].encode()).hexdigest())
        for i, one in found)
    assert sum(one is None for _, one in found) == 3  # null, empty, and one that holds the mark for a space
    for size in (token_alignment.BLOCK, 40):
        monkeypatch.setattr(token_alignment, "BLOCK", size)
        got = token_alignment.align_corpus(docs, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
        assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        assert Counter(map(tuple, got.collect())) == expected
    assert token_alignment.align_corpus(docs.limit(0), path("byte_bpe_50k.json"), path("piece_bpe_32k.model")).count() == 0


def plain_clusters(rows, k, rounds, seed):
    points = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    middle = [p for _, p in points[:k]]
    nearest = lambda p: min((sum((x - y) ** 2 for x, y in zip(p, c, strict=True)), i) for i, c in enumerate(middle))
    for _ in range(rounds):
        own = [nearest(p)[1] for _, p in points]
        for i in set(own):
            members = [p for (_, p), o in zip(points, own, strict=True) if o == i]
            middle[i] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return Counter((i, nearest(p)[1], min(nearest(p)[0], 2**63 - 1)) for i, p in points), middle


@pytest.mark.parametrize("scale,largest", [(4, 3.0), (256, 1.0), (256, 1e12)])
def test_clusters_match_brute_force(spark, scale, largest):
    r = random.Random(int(largest))
    rows = [(i, [r.choice([-1, 0, 0.25, 1, r.random()]) * largest for _ in range(3)]) for i in range(90)]
    rows += [rows[5], rows[5], (5, rows[6][1]), (None, rows[7][1])]  # repeated rows and ids, a vector without an id
    wrong = [(200, None), (201, []), (202, [1.0, 2.0]), (203, [1.0, None, 2.0]), (204, [1.0, float("nan"), 0.0]), (205, [float("inf"), 0.0, 0.0])]
    table = spark.createDataFrame([(*x, "c", 1) for x in rows + wrong], "vec_id long, embedding array<double>, cluster string, `a.b` int").repartition(4)
    vectors, clusters = centroids.cluster_vectors(table, k=8, rounds=3, dimensions=3, scale=scale, seed=2)
    expected, middle = plain_clusters([(i, [int(np.floor(scale * x)) for x in v]) for i, v in rows], 8, 3, 2)
    assert Counter(map(tuple, vectors.collect())) == expected
    found = {c.cluster: c for c in clusters.collect()}
    assert [found[i].centroid for i in range(8)] == middle
    assert sum(c.n_vectors for c in found.values()) == len(rows)
    few, own = centroids.cluster_vectors(table.where("vec_id in (1, 2, 205)"), k=8, rounds=3, dimensions=3)
    assert {r.distance for r in few.collect()} == {0} and own.count() == 2
    none, own = centroids.cluster_vectors(table.limit(0), k=8, rounds=3, dimensions=3)
    assert none.count() == 0 == own.count()


def test_a_vector_between_two_centroids_goes_to_the_smaller_number():
    winners, distances = centroids.Bisectors([[4, 0], [0, 0], [2, 2]]).nearest(np.array([[2, 0], [0, 0], [9, 9]]))
    assert winners.tolist() == [0, 1, 2] and distances.tolist() == [4, 0, 98]
    huge = centroids.LARGEST
    winners, distances = centroids.Bisectors([[huge, 0], [-huge, 0]]).nearest(np.array([[0, 0], [-huge, 0]]))
    assert winners.tolist() == [0, 1] and distances.tolist() == [2**63 - 1, 0]
