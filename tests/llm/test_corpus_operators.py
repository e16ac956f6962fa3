"""The corpus operators against brute force, round trips and held-out rows.

All texts are made up for the tests. ``ODD`` holds the cases every operator must take: null
and empty texts, a null source, repeated rows and columns with clashing names.
"""

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import conversations, decontamination, jaccard, main_text, mixing, quality, repeats, simhash, token_files
from tessera.llm.components import connected_components
from tessera.llm.simple8b import pack, unpack

SYLLABLES = ["ka", "lo", "mi", "tu", "re", "shi", "no", "pa", "vel", "dor"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, mix string, overlap string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(n))


def row(i, text, source="web"):
    return (i, text, "xx", source, len(text or ""), 0.5, "m", "o")


PASSAGE = prose(99, 60)
ODD = [row(90, None), row(91, ""), row(92, " \t\n"), row(93, "one"), row(94, "one", None), row(94, "one", None), row(95, prose(5, 6000), None)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i, 30 + 7 * i) for i in range(12)]
    edited = texts[9].split()
    edited[40] = "changed"
    texts += [texts[3], " ".join(edited), texts[1] + " " + PASSAGE, PASSAGE + "\n" + texts[2]]
    return spark.createDataFrame([row(i, t, "ab"[i % 2]) for i, t in enumerate(texts)] + ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_removed_passages_match_brute_force(docs, empty):
    rows, window = docs.collect(), 50
    first = {}
    for r in rows:
        words = (r.text or "").split()
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(first.get(key, r.doc_id), r.doc_id)
    expected = []
    for r in rows:
        words = (r.text or "").split()
        gone = {j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < r.doc_id for j in range(k, k + window)}
        expected.append((r.doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert sorted(map(tuple, repeats.remove_repeats(docs, window=window).collect())) == sorted(expected)
    assert any(e[2] for e in expected) and repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("shingle,percent", [(5, 80), (4, 85), (1, 60)])
def test_near_duplicate_groups_match_brute_force(docs, empty, shingle, percent):
    rows = {(r.doc_id, r.text): r for r in docs.collect()}
    sets = {}
    for key, r in rows.items():
        w = (r.text or "").lower().split()
        sets[key] = {tuple(w[k : k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set()
    group = {key: key[0] for key in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, shingle=shingle, percent=percent).collect()}
    assert got == {(k[0], len(sets[k]), group[k]) for k in sets}
    if percent == 80:
        kept = jaccard.keep_first(docs, shingle=shingle, percent=percent)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
        assert jaccard.near_duplicates(empty).count() == 0


def test_edited_copies_are_not_compared_with_each_other(spark, monkeypatch):
    """Copies that are close to their original only: each meets it before groups are searched."""
    words, r, copies = prose(11, 165).split(), random.Random(3), 120
    texts = [" ".join(words)]
    for i in range(copies):
        edited = list(words)
        for place in r.sample(range(5, 140), 3):
            edited[place] = f"edit{i}x{place}"  # made up for the test
        texts.append(" ".join(edited))
    written, write = [], jaccard.materialize

    def watch(df, path):
        table = write(df, path)
        if len(table.columns) == 2:  # pairs
            written.append(table.count())
        return table

    monkeypatch.setattr(jaccard, "materialize", watch)
    found = jaccard.near_duplicates(spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], SCHEMA), shingle=4, percent=85)
    assert {r.component_id for r in found.collect()} == {0}
    assert written[-1] == 0, written  # nothing is left for the last search


def test_documents_without_an_id_of_their_own(spark):
    edited = prose(1, 80).split()
    edited[40] = "changed"
    rows = [row(None, prose(1, 80)), row(1, prose(1, 80)), row(2, " ".join(edited)), row(7, prose(2, 50)), row(7, prose(3, 50)), row(7, prose(3, 50)),
            row(None, prose(4, 50)), row(None, prose(5, 50)), row(None, prose(5, 50) + " end"), row(None, None), row(None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(((r.doc_id, r.component_id) for r in jaccard.near_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 1), (1, 1), (2, 1), *[(7, 7)] * 3, *[(None, None)] * 5], key=str)
    kept = [(r.doc_id, r.text) for r in jaccard.keep_first(docs).collect()]
    last = [k for k in kept if k[1] and k[1].startswith(prose(5, 50))]
    assert len(last) == 1
    assert sorted(kept, key=str) == sorted([(1, rows[1][1]), (7, rows[3][1]), (7, rows[4][1]), (None, rows[6][1]), *last, (None, None), (None, "")], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {i: 0 for i in range(1, 41)} | {95: 90}


def test_overlaps_with_test_items(docs, empty, spark, monkeypatch):
    words = PASSAGE.split()
    items = spark.createDataFrame([(1, " ".join(words[5:30]).upper()), (2, "one"), (3, None), (4, "?!"), (5, prose(7, 9))], "item_id long, text string")
    expected = {12: 0, 14: 25, 15: 25, 93: 1, 90: 0}
    for size in (decontamination.BLOCK_WORDS, 15):  # all items at once, and in several passes
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", size)
        got = {r.doc_id: r.overlap for r in decontamination.find_overlaps(docs, items).collect()}
        assert {k: got[k].n_hit for k in expected} == expected
        assert got[14].item_ids == ["1"] and got[93].item_ids == ["2"] and "5" in got[7].item_ids
    clean = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items).collect()}
    assert 93 not in clean and " ".join(words[5:30]) not in clean[14] and clean[14].startswith(prose(1, 37)) and clean[90] is None
    assert decontamination.find_overlaps(empty, items).count() == 0


def test_mix_reaches_its_targets(docs, empty, spark):
    many = docs.unionAll(spark.createDataFrame([row(1000 + i, prose(i, 5 + i % 40), "abc"[i % 7 % 3]) for i in range(900)], SCHEMA))
    rows = [r.asDict() | r.mix.asDict() for r in mixing.mix_sources(many).collect()]
    assert len(rows) == many.count() and all(0 <= r["copies"] <= 3 for r in rows)
    by = defaultdict(list)
    for r in rows:
        by[r["source"]].append(r)
    assert sum(v[0]["target"] for v in by.values()) == pytest.approx(sum(r["size"] for r in rows))
    for v in by.values():
        assert v[0]["source_size"] == sum(r["size"] for r in v)
        assert abs(sum(r["size"] * r["copies"] for r in v) - v[0]["target"]) <= 2 * max(r["size"] for r in v)
    again = [r.asDict() | r.mix.asDict() for r in mixing.mix_sources(many.repartition(5)).collect()]
    assert sorted((r["doc_id"], r["copies"]) for r in rows) == sorted((r["doc_id"], r["copies"]) for r in again)
    assert mixing.take_mix(many).columns == docs.columns and mixing.take_mix(empty).count() == 0


def test_fingerprints_tell_edits_from_other_texts(docs, empty):
    rows = {r.doc_id: r for r in simhash.compare_edits(docs).collect()}
    assert rows[3].fingerprint == rows[12].fingerprint != rows[4].fingerprint and rows[91].fingerprint == "0" * 30
    assert all(rows[i].near_edited > rows[i].near_next for i in range(11)) and simhash.compare_edits(empty).count() == 0


def test_close_fingerprints_are_all_found(spark):
    r = random.Random(4)
    base = [(r.getrandbits(60), r.getrandbits(60)) for _ in range(30)]
    near = [(a ^ (1 << r.randrange(60)), b ^ (1 << r.randrange(60)) ^ (1 << r.randrange(60))) for a, b in base]
    table = spark.createDataFrame(base + near, "high long, low long")
    bits = lambda x, y: (x[0] ^ y[0]).bit_count() + (x[1] ^ y[1]).bit_count()
    expected = {(x, y) for x in {*base, *near} for y in {*base, *near} if x != y and bits(x, y) <= 3}
    assert {(tuple(p.query), tuple(p.match)) for p in simhash.close_fingerprints(table, table).collect()} == expected


def test_packed_integers_come_back():
    r = np.random.default_rng(1)
    for n, most in itertools.product((0, 1, 61, 5000), (1, 9, 50257, 2**64 - 1)):
        values = r.integers(0, most, n, dtype=np.uint64, endpoint=True)
        words, escapes = pack(values)
        assert (unpack(words, escapes, n) == values).all()


def test_token_files_hold_what_the_tokenizer_gives(docs, spark, tmp_dir):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    more = spark.createDataFrame([row(200 + i, t) for i, t in enumerate(["a  b", " a", "a ", "x\n y", "it's 5.5, ok..", "é　è."])], SCHEMA)
    token_files.write_token_files(docs.unionAll(more), f"{tmp_dir}/tokens", path, end_id=2)
    reference, start = Tokenizer.from_file(path), 0
    got = sorted(token_files.read_token_files(spark, f"{tmp_dir}/tokens").collect(), key=lambda r: r.start)
    for r, doc in zip(got, sorted(docs.unionAll(more).collect(), key=lambda r: (r.doc_id, r.text or "")), strict=True):
        ids = reference.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.ids) == (doc.doc_id, start, ids)
        start += len(ids)


def test_digests_of_token_files(docs, spark, tmp_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{tmp_dir}/tokens", path, end_id=2)
    whole = [(r.doc_id, r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in token_files.read_token_files(spark, f"{tmp_dir}/tokens").collect()]
    assert sorted(map(tuple, token_files.describe_token_files(spark, f"{tmp_dir}/tokens").collect())) == sorted(whole)
    token_files.write_token_files(docs.limit(0), f"{tmp_dir}/none", path, end_id=2)
    assert token_files.describe_token_files(spark, f"{tmp_dir}/none").count() == 0


def test_quality_on_held_out_documents(docs, spark):
    noisy = lambda i: " ".join(w + "##" * (k % 2) for k, w in enumerate(prose(i, 60).split()))
    corpus = spark.createDataFrame([row(i, noisy(i) if i % 3 == 0 else prose(i, 60)) for i in range(400)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1, None), (999, 1)], "doc_id long, quality int")
    model = quality.train(corpus, labels, usable=labels.doc_id < 300)
    scored = quality.score_quality(corpus, model).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 > 0) for r in scored]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())


def test_minimum_cut_is_the_cheapest_labelling():
    r = random.Random(3)
    for _ in range(60):
        scores = [r.uniform(-3, 3) for _ in range(7)]
        edges = [(a, b, r.uniform(0, 2)) for a, b in itertools.combinations(range(7), 2) if r.random() < 0.5]
        cost = lambda keep: (sum(abs(s) for s, k in zip(scores, keep, strict=True) if (s > 0) != k) + sum(w for a, b, w in edges if keep[a] != keep[b]))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(min(map(cost, itertools.product((False, True), repeat=7))))


def test_main_text_of_a_page(spark):
    page = ('<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>First  line<br>goes on.<p>Second.<div class="ad">Buy it now.</div>'
            '<script>x="<p>no</p>"</script><section id="comments"><p>Nice text, thanks a lot.</p></section></article><footer>Imprint.</footer>')
    rows = main_text.extract_main_text(spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string")).collect()
    assert [r.text for r in rows] == ["A & B\nFirst line goes on.\nSecond.", "", "", ""]


@pytest.mark.parametrize("wrapper", ["form", "div class='has-sidebar'", "div class='nav-fixed'", "div class='has-sidebar'><form"])
@pytest.mark.parametrize("name", ["article", "main"])
def test_main_text_inside_a_wrapper(wrapper, name):
    page = (f"<body><{wrapper}><nav>All pages of this site.</nav><{name}><p>The first line.</p><div class='share'>Tell your friends.</div>"
            f"<p>The second line.</p></{name}><aside><article><p>Read this too.</p></article></aside><footer>Imprint.</footer>")
    assert main_text.main_text(page) == "The first line.\nThe second line."


def test_conversations_follow_quotes(spark):
    mails = [(1, "user", "Where is the key?\nI looked."), (2, "helper", "> Where is the key?\nUnder the mat."),
             (3, "user", ">> where is  the key?\n> Under the mat.\nThanks."), (4, "user", "Other matter"), (5, "user", None), (6, "user", "> never said\n")]
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.content)
           for r in conversations.build_conversations(spark.createDataFrame(mails, "message_id long, role string, text string")).collect()}
    assert got == {1: (1, 0, None, "Where is the key?\nI looked."), 2: (1, 1, 1, "Under the mat."), 3: (1, 2, 2, "Thanks."),
                   4: (4, 0, None, "Other matter"), 5: (5, 0, None, None), 6: (6, 0, None, "")}


def test_replies_stay_in_their_copy_of_a_chat(spark):
    # Made-up chats: three copies of one, whose lines also occur alone in between.
    chat = ["Is it open?\nThanks.", "> Is it open?\n> Thanks.\nYes.\nThanks.", ">> Is it open?\n>> Thanks.\n> Yes.\n> Thanks.\nGood."]
    mails = [(10 * copy + i, "user", text) for copy in range(3) for i, text in enumerate([*chat, "Thanks.", "Is it open?", "> Yes.\nSure?"])]
    links = conversations.link_quotations(spark.createDataFrame(mails, "message_id long, role string, text string").repartition(4))
    assert dict(map(tuple, links.collect())) == {10 * copy + i: 10 * copy + parent for copy in range(3) for i, parent in ((1, 0), (2, 1), (5, 1))}
