"""Jobs over text files: word counts, indexes, amounts, people records and lookups.

``text_lines`` holds every line of every file with its path and position, so each job
selects its kind of file by path prefix (pushed down to the scan) and works on lines
as rows. Nothing is collected to the driver; sorted output uses range partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import blank_tokens, parse_decimal, parse_long
from tessera.operators.ranking import exact_median, ordered_index
from tessera.sources.tables import read_table, text_files
from tessera.workspace import materialize, run_dir


# ---------------------------------------------------------------- prose

def words_of(lines: DataFrame) -> DataFrame:
    """One row per white-space separated token (case and punctuation kept)."""
    return lines.select("file", F.explode(blank_tokens("line")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    return words_of(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def write_count_lines(counts: DataFrame, path: str) -> None:
    """Writes ``count,word`` lines, most frequent first (range-partitioned total order)."""
    (counts.orderBy(F.col("count").desc(), F.col("word").asc())
     .select(F.concat_ws(",", F.col("count").cast("string"), F.col("word")).alias("value"))
     .write.text(path))


def word_count(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Token counts of the prose files, most frequent first; also written as text lines."""
    out = output_dir or run_dir(spark, "word_count")
    counts = materialize(count_words(text_files(spark, data_dir, "words")), f"{out}/table")
    write_count_lines(counts, f"{out}/lines")
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).select("word", "count")


WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(line, '[ \t]+')) AS word FROM text_lines WHERE file LIKE 'words/%')
WHERE word <> '' GROUP BY word
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word to the sorted list of files containing it.

    (word, file) pairs are de-duplicated first, with map-side combining, so a word's
    list holds each file once; the list is as long as the number of files that use it.
    """
    pairs = words_of(text_files(spark, data_dir, "words")).select("word", "file").distinct()
    return pairs.groupBy("word").agg(F.sort_array(F.collect_list("file")).alias("files")).select(
        "word", "files", F.size("files").cast("long").alias("n_files")
    )


INVERTED_INDEX_SQL = """
SELECT word, list_sort(list(DISTINCT file)) AS files, COUNT(DISTINCT file) AS n_files FROM (
  SELECT file, unnest(regexp_split_to_array(line, '[ \t]+')) AS word FROM text_lines WHERE file LIKE 'words/%')
WHERE word <> '' GROUP BY word
"""


# ---------------------------------------------------------------- amounts and numbers

def amounts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return (text_files(spark, data_dir, "amounts")
            .select(parse_decimal("line").alias("amount")).where(F.col("amount").isNotNull()))


def sorted_amounts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All amounts in ascending order with their 1-based position; also written as text."""
    out = output_dir or run_dir(spark, "sorted_amounts")
    ranked = ordered_index(amounts_of(spark, data_dir), [F.col("amount").asc()], name="pos", start=1)
    table = materialize(ranked.select("pos", "amount"), f"{out}/table")
    table.orderBy("pos").select(F.col("amount").cast("string").alias("value")).write.text(f"{out}/lines")
    return table


SORTED_AMOUNTS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY amount) AS pos, amount FROM (
  SELECT CAST(trim(line) AS DOUBLE) AS amount FROM text_lines
  WHERE file LIKE 'amounts/%' AND regexp_full_match(trim(line), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
"""


def median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of all amounts; only the values around the middle rank are sorted."""
    n, median = exact_median(amounts_of(spark, data_dir), "amount")
    return spark.createDataFrame([(n, median)], "n long, median double")


MEDIAN_AMOUNT_SQL = """
SELECT COUNT(*) AS n, quantile_cont(amount, 0.5) AS median FROM (
  SELECT CAST(trim(line) AS DOUBLE) AS amount FROM text_lines
  WHERE file LIKE 'amounts/%' AND regexp_full_match(trim(line), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
"""


def xor_odd_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """XOR of all integers of the number files (partial XORs per task, then combined)."""
    v = text_files(spark, data_dir, "numbers").select(parse_long("line").alias("v")).where(F.col("v").isNotNull())
    return v.agg(F.count(F.lit(1)).alias("n_values"), F.bit_xor("v").alias("xor_value"))


XOR_ODD_VALUE_SQL = """
SELECT COUNT(*) AS n_values, bit_xor(v) AS xor_value FROM (
  SELECT TRY_CAST(trim(line) AS BIGINT) AS v FROM text_lines
  WHERE file LIKE 'numbers/%' AND regexp_full_match(trim(line), '-?[0-9]+'))
WHERE v IS NOT NULL
"""


# ---------------------------------------------------------------- people

def young_people_sql(spark: SparkSession, data_dir: str, bound: float = 25.0) -> DataFrame:
    """People from ``name,age`` files younger than ``bound``, selected with Spark SQL.

    The age stays text until it turns out to be a number; white space around it doesn't matter.
    """
    people = text_files(spark, data_dir, "people").select(
        "file", "line_no", F.split("line", ",", -1).getItem(0).alias("name"),
        parse_decimal(F.get(F.split("line", ",", -1), 1)).alias("age"))
    return spark.sql("SELECT file, line_no, name, age FROM {people} WHERE age < {bound}", people=people, bound=float(bound))


YOUNG_PEOPLE_SQL = """
SELECT file, line_no, split_part(line, ',', 1) AS name, CAST(trim(split_part(line, ',', 2), ' \t\r\n\v\f') AS DOUBLE) AS age
FROM text_lines WHERE file LIKE 'people/%' AND strpos(line, ',') > 0
  AND regexp_full_match(trim(split_part(line, ',', 2), ' \t\r\n\v\f'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND CAST(trim(split_part(line, ',', 2), ' \t\r\n\v\f') AS DOUBLE) < 25
"""


def json_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-lines people parsed into a semi-structured VARIANT; bad lines drop out."""
    lines = text_files(spark, data_dir, "json").select("file", "line_no", F.try_parse_json("line").alias("v"))
    return lines.where(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT"))


def _is_number(v):
    t = F.schema_of_variant(v)
    return t.startswith("BIGINT") | t.startswith("INT") | t.startswith("SMALLINT") | t.startswith("TINYINT") \
        | t.startswith("DECIMAL") | t.startswith("DOUBLE") | t.startswith("FLOAT")


def teen_people_json(spark: SparkSession, data_dir: str, low: int = 13, high: int = 19) -> DataFrame:
    """People aged ``low``..``high``; an age counts only when it is a JSON number."""
    p = json_people(spark, data_dir)
    age_v = F.variant_get("v", "$.age", "variant")
    age = F.when(_is_number(age_v), F.try_variant_get("v", "$.age", "double"))
    return (p.where(age.between(low, high))
            .select("file", "line_no", F.try_variant_get("v", "$.name", "string").alias("name"), age.cast("long").alias("age")))


TEEN_PEOPLE_JSON_SQL = """
SELECT file, line_no, json_extract_string(line, '$.name') AS name,
       CAST(trunc(CAST(json_extract(line, '$.age') AS DOUBLE)) AS BIGINT) AS age
FROM text_lines
WHERE file LIKE 'json/%' AND json_valid(line) AND json_type(line) = 'OBJECT'
  AND json_type(line, '$.age') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
  AND CAST(json_extract(line, '$.age') AS DOUBLE) BETWEEN 13 AND 19
"""


def nested_json_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, city and state of people whose ``address`` is a JSON object."""
    p = json_people(spark, data_dir)
    addr = F.variant_get("v", "$.address", "variant")
    return p.where(F.schema_of_variant(addr).startswith("OBJECT")).select(
        "file", "line_no",
        F.try_variant_get("v", "$.name", "string").alias("name"),
        F.try_variant_get("v", "$.address.city", "string").alias("city"),
        F.try_variant_get("v", "$.address.state", "string").alias("state"),
    )


NESTED_JSON_CITIES_SQL = """
SELECT file, line_no, json_extract_string(line, '$.name') AS name,
       json_extract_string(line, '$.address.city') AS city, json_extract_string(line, '$.address.state') AS state
FROM text_lines
WHERE file LIKE 'json/%' AND json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.address') = 'OBJECT'
"""


# ---------------------------------------------------------------- records

def distinct_day_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = text_files(spark, data_dir, "dedup").select(blank_tokens("line").alias("t"))
    return (t.where(F.size("t") >= 2).select(F.col("t")[0].alias("day"), F.col("t")[1].alias("tag"))
            .groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n")))


DISTINCT_DAY_TAGS_SQL = """
SELECT t[1] AS day, t[2] AS tag, COUNT(*) AS n FROM (
  SELECT list_filter(regexp_split_to_array(line, '[ \t]+'), lambda x: x <> '') AS t FROM text_lines WHERE file LIKE 'dedup/%')
WHERE len(t) >= 2 GROUP BY 1, 2
"""


def family_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = (text_files(spark, data_dir, "family")
         .where(F.trim(F.col("line")) != "child parent")
         .select(blank_tokens("line").alias("t")))
    return t.where(F.size("t") >= 2).select(F.col("t")[0].alias("child"), F.col("t")[1].alias("parent")).distinct()


def grandparent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(grandchild, grandparent) pairs from a self-join of de-duplicated child-parent records."""
    rec = family_records(spark, data_dir)
    up = rec.select(F.col("child").alias("mid"), F.col("parent").alias("grandparent"))
    return (rec.join(up, rec["parent"] == up["mid"])
            .select(F.col("child").alias("grandchild"), "grandparent").distinct())


GRANDPARENT_PAIRS_SQL = """
WITH r AS (
  SELECT DISTINCT t[1] AS child, t[2] AS parent FROM (
    SELECT list_filter(regexp_split_to_array(line, '[ \t]+'), lambda x: x <> '') AS t FROM text_lines
    WHERE file LIKE 'family/%' AND trim(line) <> 'child parent') WHERE len(t) >= 2)
SELECT DISTINCT a.child AS grandchild, b.parent AS grandparent FROM r a JOIN r b ON a.parent = b.child
"""


def city_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs lines 2k-1 (code) and 2k (name) of each code file; an unpaired last line drops out."""
    lines = text_files(spark, data_dir, "codes").select(
        "file", ((F.col("line_no") + 1) / 2).cast("int").alias("pair_no"),
        (F.col("line_no") % 2 == 1).alias("is_code"), F.trim(F.col("line")).alias("text"),
    )
    pairs = lines.groupBy("file", "pair_no").agg(
        F.max(F.when(F.col("is_code"), F.col("text"))).alias("code"),
        F.max(F.when(~F.col("is_code"), F.col("text"))).alias("name"),
        F.count(F.lit(1)).alias("_n"),
    )
    return pairs.where(F.col("code").isNotNull() & F.col("name").isNotNull()).select("file", "pair_no", "code", "name")


CITY_CODE_TABLE_SQL = """
SELECT a.file, CAST((a.line_no + 1) / 2 AS INTEGER) AS pair_no, trim(a.line) AS code, trim(b.line) AS name
FROM text_lines a JOIN text_lines b ON a.file = b.file AND b.line_no = a.line_no + 1
WHERE a.file LIKE 'codes/%' AND a.line_no % 2 = 1
"""


# ---------------------------------------------------------------- wide-column cells

# Which cell feeds each SQL column: column <- (family, qualifier).
CELL_MAPPING = {"c1": ("f1", "c2"), "c2": ("f2", "c2"), "c3": ("f3", "c3")}


def wide_column_view(spark: SparkSession, data_dir: str, mapping: dict | None = None) -> DataFrame:
    """Newest value of each mapped cell per row key (ties on version: greatest value)."""
    mapping = mapping or CELL_MAPPING
    cells = read_table(spark, data_dir, "cells")
    newest = {}
    for name, (fam, qual) in mapping.items():
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        newest[name] = F.max(F.when(hit, F.struct("version", "value"))).getField("value").alias(name)
    view = cells.groupBy("row_key").agg(*newest.values())
    cols = list(mapping)
    joined = F.concat(*[x for c in cols for x in (F.col(c), F.lit("|"))][:-1])
    return view.select("row_key", *cols, joined.alias("joined"))


WIDE_COLUMN_VIEW_SQL = """
WITH k AS (SELECT DISTINCT row_key FROM cells),
pick AS (
  SELECT row_key, family, qualifier, arg_max(value, (version, value)) AS value FROM cells GROUP BY ALL)
SELECT k.row_key, a.value AS c1, b.value AS c2, c.value AS c3, a.value || '|' || b.value || '|' || c.value AS joined
FROM k
LEFT JOIN pick a ON a.row_key = k.row_key AND a.family = 'f1' AND a.qualifier = 'c2'
LEFT JOIN pick b ON b.row_key = k.row_key AND b.family = 'f2' AND b.qualifier = 'c2'
LEFT JOIN pick c ON c.row_key = k.row_key AND c.family = 'f3' AND c.qualifier = 'c3'
"""


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each cell held one value, to read the table as it stood at any time.

    Of several values with one version, the greatest counts. Neighbouring versions with the same
    value are one period. ``valid_to`` is the start of the next period, null for the last.
    """
    cell = ["row_key", "family", "qualifier"]
    in_order = Window.partitionBy(*cell).orderBy("valid_from")
    versions = read_table(spark, data_dir, "cells").groupBy(*cell, F.col("version").alias("valid_from")).agg(F.max("value").alias("value"))
    before = F.lag(F.struct("value")).over(in_order)
    starts = versions.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
    return starts.select(*cell, "value", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


CELL_HISTORY_SQL = """
WITH v AS (SELECT row_key, family, qualifier, version, MAX(value) AS value FROM cells GROUP BY ALL),
s AS (SELECT *, lag(value) OVER w AS before, row_number() OVER w AS n FROM v
      WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY version))
SELECT row_key, family, qualifier, value, version AS valid_from,
       lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to
FROM s WHERE n = 1 OR value IS DISTINCT FROM before
"""
