"""Benchmark passages in training text, found through a positional inverted index.

The index stores where each word of the test items stands in the training documents. A test
window is looked up from its rarest word: every posting of that word, shifted by the word's
place in the window, is a possible start, and the postings of the other words must agree.
Everything is built from joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import KEY, ascii_lower, identified, keyed, stored, texts

#: ASCII characters that separate words, once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands after the last word of each document, so that its position is the number of words.
END = ""


def words(text: str) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return F.array_remove(F.split(ascii_lower(F.col(text)), BETWEEN_WORDS), "")


def test_windows(items: DataFrame, length: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_id, phrase)`` of all runs of ``length`` words; a shorter item is one window.

    ``phrase`` is an array of words. Items without words, and null texts, have none.
    """
    split = items.select(F.col(key).cast("string").alias("item_id"), words(text).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (length - 1), F.lit(1)))
    return split.withColumn("at", F.explode(starts)).select("item_id", F.slice("w", F.col("at"), length).alias("phrase")).distinct()


def build_index(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``(doc_id, position, term)`` of the words in ``terms(word, term)``, stored once."""
    marked = texts(documents).select("doc_id", F.array_append(words("text"), F.lit(END)).alias("w"))
    postings = marked.select("doc_id", F.posexplode("w").alias("position", "word"))
    return stored(postings.join(terms, "word").select("doc_id", "position", "term"), "postings")


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(doc_id, start, window)`` wherever all terms of a window stand in their order.

    ``phrases`` has a row ``(window, length, offset, term)`` for each word of each window.
    """
    frequency = index.groupBy("term").count()
    rarest = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "offset")
    ranked = stored(phrases.join(frequency, "term", "left").withColumn("rank", F.row_number().over(rarest)), "windows")
    first = ranked.where("rank = 1").select("window", "length", "term", F.col("offset").alias("shift"))
    starts = index.join(first, "term").select("doc_id", (F.col("position") - F.col("shift")).alias("start"), "window", "length")
    starts = stored(starts.where("start >= 0").distinct(), "starts")
    # Lists are intersected by rarity: the second word thins the starts before all others are asked for.
    second = ranked.where("rank = 2").select("window", "term", "offset")
    single = starts.where("length = 1")
    wanted = starts.join(second, "window").withColumn("position", F.col("start") + F.col("offset"))
    thinned = stored(wanted.join(index, ["doc_id", "position", "term"], "left_semi").select(starts.columns), "starts")
    others = thinned.join(ranked.where("rank > 2").select("window", "term", "offset"), "window")
    others = others.withColumn("position", F.col("start") + F.col("offset"))
    agreed = others.join(index, ["doc_id", "position", "term"], "left_semi")
    counted = agreed.groupBy("doc_id", "start", "window", "length").count().where("count = length - 2")
    pairs = thinned.where("length = 2")
    columns = ["doc_id", "start", "window", "length"]
    return counted.select(columns).unionByName(single.select(columns)).unionByName(pairs.select(columns))


def proximity_matches(index: DataFrame, first: int, second: int, within: int) -> DataFrame:
    """``(doc_id, position, other)`` where two terms stand at most ``within`` words apart, in either order.

    Positions are compared in blocks of ``within`` words, so a long document's postings are
    never all paired with each other.
    """
    block = F.floor(F.col("position") / (within + 1))
    left = index.where(F.col("term") == first).withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
    right = index.where(F.col("term") == second).select("doc_id", F.col("position").alias("other"), block.alias("block"))
    near = left.join(right, ["doc_id", "block"]).where(F.abs(F.col("position") - F.col("other")) <= within)
    return near.select("doc_id", "position", "other").where("position <> other")


def contamination(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """Words of every document that lie inside a window of a test item, and those items.

    Null and blank texts have no words and no hits. Rows that repeat a doc_id are one
    document, and so are rows without one; repeated items count once; an item without id is matched but not listed. Empty
    tables give no rows, or rows without hits; other columns are not read.
    """
    windows = stored(test_windows(items, length), "windows")
    numbered = stored(windows.select("phrase").distinct().withColumn("window", F.monotonically_increasing_id()), "windows")
    exploded = numbered.select("window", F.size("phrase").alias("length"), F.posexplode("phrase").alias("offset", "word"))
    end = documents.sparkSession.range(1).select(F.lit(END).alias("word"))
    terms = exploded.select("word").distinct().unionByName(end).withColumn("term", F.monotonically_increasing_id())
    terms = stored(terms, "terms")
    index = build_index(documents, terms)
    phrases = exploded.join(terms, "word").select("window", "length", "offset", "term")
    matches = stored(phrase_matches(index, phrases), "matches")

    # Words covered by at least one match: each match adds what reaches beyond those before it.
    spans = matches.groupBy("doc_id", "start").agg(F.max("length").alias("length"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max(F.col("start") + F.col("length")).over(before), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("start") + F.col("length") - F.greatest("start", "reach"))
    hits = spans.withColumn("reach", reach).groupBy("doc_id").agg(F.sum(fresh).alias("n_hit"))

    of_window = windows.join(numbered, "phrase").select("window", "item_id").where("item_id is not null")
    listed = matches.select("doc_id", "window").distinct().join(of_window, "window").select("doc_id", "item_id").distinct()
    listed = listed.groupBy("doc_id").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    end_term = terms.where(F.col("word") == END).select("term")
    sizes = index.join(F.broadcast(end_term), "term").groupBy("doc_id").agg(F.max("position").cast("long").alias("n_words"))  # one row
    found = sizes.join(hits, "doc_id", "left").join(listed, "doc_id", "left")
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return identified(found).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_of).cast("long").alias("n_items"),
        items_of.alias("items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def keep_clean(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """The documents that hold no window of a test item, with all their columns."""
    rows = keyed(documents)
    found = contamination(rows.select(F.col(KEY).alias("doc_id"), "text"), items, length)
    hit = stored(found.where("contaminated").select(F.col("doc_id").alias(KEY)), "contaminated")
    return rows.join(hit, KEY, "left_anti").select(documents.columns)
