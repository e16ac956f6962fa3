"""Text-file jobs on small invented files, including odd lines."""

from tessera.plans import text_files
from tests.tables import text_lines


def test_word_count_and_inverted_index(spark, tmp_dir):
    text_lines(tmp_dir, {
        "words/a.txt": ["Hello word ", "This is a dog", "Hello dog"],
        "words/b.txt": ["", "  hello\tdog  ", "Hello"],
        "amounts/x.txt": ["1.0"],
    })
    wc = text_files.word_count(spark, tmp_dir).collect()
    assert [(r.word, r["count"]) for r in wc] == [
        ("Hello", 3), ("dog", 3), ("This", 1), ("a", 1), ("hello", 1), ("is", 1), ("word", 1)]
    idx = {r.word: (r.files, r.n_files) for r in text_files.inverted_index(spark, tmp_dir).collect()}
    assert idx["Hello"] == (["words/a.txt", "words/b.txt"], 2)
    assert idx["word"] == (["words/a.txt"], 1)


def test_amounts_median_and_sort(spark, tmp_dir):
    values = [-7.5, 0, 0.25, 40, 40, 40, 41, 300, 1e6]
    text_lines(tmp_dir, {"amounts/a.txt": [str(v) for v in values[5:]] + ["n/a", ""],
                         "amounts/b.txt": [f" {v} " for v in values[:5]]})
    med = text_files.median_amount(spark, tmp_dir).first()
    assert (med.n, med.median) == (9, 40.0)
    pos = [(r.pos, r.amount) for r in text_files.sorted_amounts(spark, tmp_dir).orderBy("pos").collect()]
    assert pos == [(i + 1, float(v)) for i, v in enumerate(values)]


def test_median_of_even_and_empty(spark, tmp_dir):
    text_lines(tmp_dir, {"amounts/a.txt": ["4", "1", "3", "2"], "numbers/n.txt": ["1"]})
    assert tuple(text_files.median_amount(spark, tmp_dir).first()) == (4, 2.5)
    text_lines(tmp_dir, {"amounts/a.txt": ["6", "1", "6", "9"]})
    assert tuple(text_files.median_amount(spark, tmp_dir).first()) == (4, 6.0)


def test_xor_finds_odd_one(spark, tmp_dir):
    nums = [8, 21, 8, 4, 4, 12, 21]
    text_lines(tmp_dir, {"numbers/a.txt": [str(n) for n in nums] + ["4.5", "x", "99999999999999999999"]})
    assert tuple(text_files.xor_odd_value(spark, tmp_dir).first()) == (7, 12)


def test_people_text_and_json(spark, tmp_dir):
    text_lines(tmp_dir, {
        "people/p.txt": ["Ida,\t21", "Bo,-1", "no comma", "Cleo,1e1,x"],
        "people/q.txt": ["", "Dag,25", "Eli, ", "Fay,old"],
        "json/j.txt": ['{"age":12.9,"name":"Gil"}', '{"age":13.5,"name":"Hal","address":{"state":"Ohio"}}', "{", "7",
                       '{"name":"Ivo","age":"18"}', '{"name":"Jo","age":14,"address":{"city":"Lakeside","state":"Iowa"}}'],
    })
    young = sorted((r.name, r.age) for r in text_files.young_people_sql(spark, tmp_dir).collect())
    assert young == [("Bo", -1.0), ("Cleo", 10.0), ("Ida", 21.0)]
    assert "Jo" in {r.name for r in text_files.teen_people_json(spark, tmp_dir).collect()}
    assert ("Jo", "Lakeside", "Iowa") in {(r.name, r.city, r.state) for r in text_files.nested_json_cities(spark, tmp_dir).collect()}


def test_day_tags_grandparents_and_codes(spark, tmp_dir):
    family = ["child parent", "Ada Bea", "Ada Carl", "Bea Dora", "Bea Emil", "Carl Finn", "Gus Bea", "Hana Gus", "Ada Bea", "lonely"]
    text_lines(tmp_dir, {
        "dedup/1.txt": ["2031-7-4 kite", "2031-7-5 bell", "2031-7-6 drum"],
        "dedup/2.txt": ["2031-7-4 kite", " 2031-7-6  drum", "bad"],
        "family/f.txt": family,
        "codes/c.txt": [" 0417 ", "Brookfield", "0523", "Élan", "0600"],
    })
    tags = sorted(tuple(r) for r in text_files.distinct_day_tags(spark, tmp_dir).collect())
    assert tags == [("2031-7-4", "kite", 2), ("2031-7-5", "bell", 1), ("2031-7-6", "drum", 2)]
    pairs = sorted(tuple(r) for r in text_files.grandparent_pairs(spark, tmp_dir).collect())
    assert pairs == [("Ada", "Dora"), ("Ada", "Emil"), ("Ada", "Finn"), ("Gus", "Dora"), ("Gus", "Emil"), ("Hana", "Bea")]
    codes = sorted(tuple(r) for r in text_files.city_code_table(spark, tmp_dir).collect())
    assert codes == [("codes/c.txt", 1, "0417", "Brookfield"), ("codes/c.txt", 2, "0523", "Élan")]
