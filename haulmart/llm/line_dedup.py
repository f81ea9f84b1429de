"""Removal of passages that many documents share, by content-defined chunks of lines.

A rolling hash over each two neighbouring lines is looked up among those of the
whole table. A chunk to remove is a run of lines whose hashes have all occurred
before, so it begins and ends where the shared passage does, whatever stands
around it. A long line is looked up on its own too. Where hashes agree, the lines
are compared byte by byte. Only chunks of some length go: closing brackets, table
headings and turns of dialogue recur without being copied.

Everything is built from DataFrame functions and runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once per row however often it is named."""
    return F.element_at(F.transform(F.array(value), use), 1)


def line_windows(text: Column, long_line: int) -> Column:
    """All that is looked up of a text, as an array of structs (line, after, place, n_lines, chars, chars_after).

    These are each two neighbouring lines, and each line of at least ``long_line``
    characters, which has its own hash twice. Two blank lines are no passage, and
    two long ones are looked up one by one.
    """
    lines = F.transform(
        F.split(text, "\n", -1),
        lambda line: F.struct(
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
            (F.length(line) >= long_line).alias("long"),
            (F.trim(line) == "").alias("blank"),
        ),
    )

    def window(line: Column, after: Column, place: Column, n_lines: int, counts: Column) -> Column:
        found = F.struct(
            line["hash"].alias("line"),
            after["hash"].alias("after"),
            place.alias("place"),
            F.lit(n_lines).alias("n_lines"),
            line["chars"].alias("chars"),
            after["chars"].alias("chars_after"),
        )
        return F.when(counts, found)

    def windows(all_lines: Column) -> Column:
        def pair(line: Column, i: Column) -> Column:
            after = F.get(all_lines, i + 1)
            counts = after.isNotNull() & ~(line["long"] & after["long"]) & ~(line["blank"] & after["blank"])
            return window(line, after, i, 2, counts)

        alone = F.transform(all_lines, lambda line, i: window(line, line, i, 1, line["long"]))
        return F.array_compact(F.concat(alone, F.transform(all_lines, pair)))

    return _once(lines, windows)


def remove_repeated_chunks(docs: DataFrame, long_line: int = 200, least_chars: int = 100, removed: str = "removed_lines") -> DataFrame:
    """Remove repeated passages of whole lines from all texts, if they have ``least_chars`` characters or more.

    A passage is two lines or more, or one of at least ``long_line`` characters.
    The first occurrence, by doc_id and place, stays, so each line that goes is
    still found earlier. All columns are kept; the text changes, and the number of
    lines removed is added under the name ``removed``, in place of any column of
    that name. Rows that are equal in doc_id and text count as one document, so
    both keep what either keeps. A row without an id comes before all others. Null
    texts stay null, and a text may become empty. An empty table stays empty.
    """
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    others = [c for c in docs.columns if c not in ("doc_id", "text", removed)]
    keyed = docs.select(row.alias("row"), "text", F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("others"))
    lines = F.split("text", "\n", -1)
    windows = keyed.where(F.col("text").isNotNull()).select("row", F.inline(line_windows(F.col("text"), long_line)))
    key = ["line", "after"]
    repeated = windows.groupBy(key).count().where("count > 1").select(key)
    found = windows.join(repeated, key).checkpoint()

    # Bytes are compared only where hashes agree: lines of one hash that differ are left alone.
    places = F.explode(F.sequence(F.col("place"), F.col("place") + F.col("n_lines") - 1)).alias("place")
    marked = found.select("row", places).groupBy("row").agg(F.collect_set("place").alias("places"))
    chosen = _once(lines, lambda all_lines: F.transform("places", lambda k: F.get(all_lines, k)))
    texts = keyed.select("row", "text").join(marked, "row").select(F.explode(chosen).alias("text"))
    compared = texts.groupBy(F.xxhash64("text").alias("hash")).agg(F.min("text").alias("low"), F.max("text").alias("high"))
    differing = compared.where("low != high").agg(F.collect_set("hash").alias("differing"))

    at = F.struct("row", "place")
    firsts = found.groupBy(key).agg(F.min(at).alias("first"))
    # A passage may overlap its own first occurrence, as in a run of equal lines; that one stays whole.
    first_end = F.when(F.col("row") == F.col("first.row"), F.col("first.place") + F.col("n_lines")).otherwise(0)
    both = F.array(
        F.struct("place", "chars"),
        F.struct((F.col("place") + F.col("n_lines") - 1).alias("place"), F.col("chars_after").alias("chars")),
    )
    again = (
        found.join(firsts, key)
        .where(at != F.col("first"))
        .crossJoin(F.broadcast(differing))
        .where(~F.array_contains("differing", F.col("line")) & ~F.array_contains("differing", F.col("after")))
        .select("row", first_end.alias("first_end"), F.inline(both))
        .where("place >= first_end")
        .repartition("row")
        .groupBy("row", "place")
        .agg(F.max("chars").alias("chars"))
    )
    # Neighbouring lines that go form one chunk: their places rise as fast as their number.
    chunk = F.col("place") - F.row_number().over(Window.partitionBy("row").orderBy("place"))
    sized = again.withColumn("chunk", chunk).withColumn("size", F.sum("chars").over(Window.partitionBy("row", "chunk")))
    repeats = sized.where(F.col("size") >= least_chars).groupBy("row").agg(F.collect_set("place").alias("places"))

    def without(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "places")
        return F.array_join(F.transform(kept, lambda k: F.get(all_lines, k)), "\n")

    cleaned = F.when(F.col("places").isNull(), F.col("text")).otherwise(_once(lines, without))
    # The id is taken from the key, so that both joins can read the same shuffled texts.
    values = {"text": cleaned, "doc_id": F.col("row.id")}
    columns = [values.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns if c != removed]
    joined = keyed.join(repeats, "row", "left")
    return joined.select(*columns, F.coalesce(F.size("places"), F.lit(0)).cast("long").alias(removed))
