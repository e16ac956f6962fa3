import pytest

from tessera.sources import files
from tessera.sources.files import read_delimited, read_vectors, write_delimited


def test_delimited_round_trip(spark, tmp_dir):
    rows = [(1, 10, 4.5, 1700000000), (2, 11, 3.0, 1700000001), (0, 12, 5.0, 1700000002)]
    df = spark.createDataFrame(rows, "user int, movie int, rating double, ts long")
    write_delimited(df, f"{tmp_dir}/ratings", ["user", "movie", "rating", "ts"], "::")
    back = read_delimited(spark, f"{tmp_dir}/ratings", "::",
                          [("user", "int"), ("movie", "int"), ("rating", "double"), ("ts", "long")])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    with pytest.raises(Exception):
        write_delimited(df, f"{tmp_dir}/ratings", ["user"], "::")


def test_extra_fields_and_bad_records(spark, tmp_dir):
    with open(f"{tmp_dir}/movies.txt", "w") as f:
        # Invented catalogue lines, one with a colon inside the title, one malformed.
        f.write("1::Toy Story (1995)::Animation\n2::Alien: Part 2 (1986)::Sci-Fi\nx::Broken\n")
    cols = [("movie", "int"), ("title", "string")]
    loose = read_delimited(spark, f"{tmp_dir}/movies.txt", "::", cols).collect()
    assert [tuple(r) for r in loose] == [(1, "Toy Story (1995)"), (2, "Alien: Part 2 (1986)"), (None, "Broken")]
    strict = read_delimited(spark, f"{tmp_dir}/movies.txt", "::", cols, strict=True).count()
    assert strict == 2


def test_read_vectors(spark, tmp_dir):
    with open(f"{tmp_dir}/v.txt", "w") as f:
        f.write("1 0  0 0 2 \n0 0 3 0 0\n\n0\t4 0 0 0\n")
    got = [r.features for r in read_vectors(spark, f"{tmp_dir}/v.txt").collect()]
    assert got == [[1.0, 0, 0, 0, 2], [0, 0, 3.0, 0, 0], [0, 4.0, 0, 0, 0]]


def test_csv_columns_are_found_by_name(spark, tmp_dir):
    import csv
    import os

    # Made-up codes with everything that CSV has to protect.
    odd = ["007", " padded ", "a,b", 'say "hi"', "back\\slash", "two\nlines", "two\r\nlines", "é漢", "", "#x", "null"]
    layouts = [["code", "rating", "extra"], ["rating", "code"]]
    for i, names in enumerate(layouts):
        os.makedirs(f"{tmp_dir}/csv", exist_ok=True)
        with open(f"{tmp_dir}/csv/{i}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
            out.writerows([names, *([{"code": c, "rating": 1.5, "extra": "e"}[n] for n in names] for c in odd),
                           [{"code": None, "rating": None, "extra": "e"}[n] for n in names]])
    got = files.read_csv_by_name(spark, f"{tmp_dir}/csv", "code string, rating double")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(c, 1.5) for c in odd] * 2 + [(None, None)] * 2, key=str)
    os.makedirs(f"{tmp_dir}/none")
    assert files.read_csv_by_name(spark, f"{tmp_dir}/none", "code string").count() == 0
