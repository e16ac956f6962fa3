"""Conversations from messages that quote each other.

Replies repeat what they answer in lines marked with ``>``, one mark for each level. The
quoted passages are hashed and looked up among those that messages wrote themselves, which
tells what a message replies to. Following these links up gives the conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import materialize, run_dir

_MARKS = r"^((?:[ \t]*>)+)"


def _level(line: Column) -> Column:
    return F.char_length(F.translate(F.regexp_extract(line, _MARKS, 1), " \t", ""))


def _normal(line: Column) -> Column:
    """The words of a line without its marks, in lower case."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))


def _passages(text: Column) -> Column:
    """The normal lines of each run of lines with equally many marks, as (``level``, ``words``)."""
    # A value bound by a function over one element is computed once, not at each use.
    bind = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    lines = F.transform(F.split(text, "\r?\n"), lambda line: F.struct(_level(line).alias("level"), _normal(line).alias("words")))

    def cut(lines: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: ~F.get(lines, i - 1)["level"].eqNullSafe(F.get(lines, i - 2)["level"]))
        return bind(starts, lambda starts: F.transform(starts, lambda start, k: F.struct(
            F.get(lines, start - 1)["level"].alias("level"),
            F.filter(F.slice(lines, start, F.coalesce(F.get(starts, k + 1), F.size(lines) + 1) - start)["words"], lambda words: words != "").alias("words"))))

    return bind(lines, cut)


def _latest_writers(pieces: DataFrame) -> DataFrame:
    """Adds ``parent`` to the quoted pieces: the latest earlier message that wrote the same.

    A piece may be as common as a greeting, so its messages are searched in ranges of ids. Each
    range starts from the last writer of the ranges before it.
    """
    writer = F.when(F.col("level") == 0, F.col("message"))
    before = Window.partitionBy("hash").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (pieces.groupBy("hash", "range").agg(F.max(writer).alias("writer")).withColumn("writer", F.max("writer").over(before))
               .where("writer is not null").select("hash", "range", F.col("writer").alias("message"), F.lit(0).alias("level")))
    # Of one message, what it quotes comes before what it writes, so it never answers itself.
    so_far = Window.partitionBy("hash", "range").orderBy("message", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, 0)
    return pieces.unionByName(carried, allowMissingColumns=True).withColumn("parent", F.max(writer).over(so_far)).where("level > 0")


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """(``message``, ``parent``): what each message replies to.

    ``id_col`` gives the order in which messages were sent. A quoted passage, lines in a row with
    equally many marks, belongs to the latest earlier message that wrote it as a whole. If there is
    none, as when only a part is quoted, this holds for each of its lines. The parent is the message
    with most quoted characters at the lowest level that has any; of equals, the latest. Messages
    that quote nothing known are left out, and so are rows without an id.
    """
    spark = messages.sparkSession
    whole = F.array_join("p.words", " ")
    pieces = (messages.where(F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("message"), F.posexplode(_passages(F.col(text_col).cast("string"))).alias("passage", "p")).where(F.size("p.words") > 0)
              .select("message", "passage", "p.level", F.posexplode(F.when(F.size("p.words") > 1, F.concat(F.array(whole), "p.words")).otherwise(F.col("p.words"))).alias("place", "words"))
              .select("message", "passage", "level", "place", F.char_length("words").alias("size"), F.xxhash64("words").alias("hash")))
    pieces = materialize(pieces, run_dir(spark, "passages"))  # cutting into ranges reads them twice
    pieces = materialize(pieces.repartitionByRange("message").withColumn("range", F.spark_partition_id()), run_dir(spark, "quotes"))
    found = _latest_writers(pieces).where("parent is not null").withColumn("first", F.min("place").over(Window.partitionBy("message", "passage")))
    votes = found.where("place = 0 or first > 0").groupBy("message", "level", "parent").agg(F.sum("size").alias("size"))
    return votes.groupBy("message").agg(F.max(F.struct(-F.col("level"), "size", "parent")).alias("best")).select("message", F.col("best.parent").alias("parent"))


def build_conversations(messages: DataFrame, id_col: str = "message_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Messages arranged as conversations, without their quotes.

    Returns one row per input row: ``conversation_id`` (the first message), ``depth`` (replies
    from there), ``id_col``, ``parent_id``, ``role`` and ``content``. Sorted by depth and id, every
    message follows the one it answers. A message that answers nothing known starts its own
    conversation. Null text gives null content, a message of quotes only an empty one.
    """
    spark = messages.sparkSession
    links = materialize(link_quotations(messages, id_col, text_col), run_dir(spark, "replies"))
    # Each round doubles the number of links that a step follows. Paths that reach a first message are put aside.
    open_paths, ended = links.select("message", F.col("parent").alias("top"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("ended")), None
    while True:
        known = open_paths if ended is None else open_paths.unionAll(ended)
        upper = known.select(F.col("message").alias("top"), F.col("top").alias("above"), F.col("depth").alias("more"), F.col("ended").alias("last"))
        longer = materialize(open_paths.join(upper, "top", "left").select(
            "message", F.coalesce("above", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("last", F.lit(True)).alias("ended")), run_dir(spark, "reply-paths"))
        open_paths, done = longer.where("not ended"), longer.where("ended")
        ended = done if ended is None else ended.unionAll(done)
        if not open_paths.limit(1).count():
            break
    paths = ended
    own = F.array_join(F.filter(F.split(F.col(f"m.{text_col}").cast("string"), "\r?\n"), lambda line: _level(line) == 0), "\n")
    return (messages.alias("m").join(paths.alias("p"), F.col(f"m.{id_col}") == F.col("p.message"), "left")
            .join(links.alias("l"), F.col(f"m.{id_col}") == F.col("l.message"), "left")
            .select(F.coalesce("p.top", f"m.{id_col}").alias("conversation_id"), F.coalesce("p.depth", F.lit(0)).alias("depth"),
                    F.col(f"m.{id_col}").alias(id_col), F.col("l.parent").alias("parent_id"), F.col(f"m.{role_col}").alias("role"), F.trim(own, F.lit(" \t\n")).alias("content")))
