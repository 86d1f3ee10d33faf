"""Find benchmark passages in training documents with a positional index.

The index holds the postings (document, term, position) of search terms, terms as 32-bit hashes.
A benchmark item is searched as windows of consecutive words.
For every window the terms that are rarest in the corpus are its probes, two more than a
proximity match may lack; only their posting lists are stored and read.  Each posting, shifted back by the
probe's place in the item, says where the item would have to begin in the
document; places on which two probes agree, but for a few words put in or left out between them, are
the intersection of the shifted lists.  There the document's words are compared with every
window: equal words are a phrase match, and a window whose words nearly all
stand close by is a proximity match.  Two terms of one hash add places to compare, never matches.

Everything runs as DataFrame expressions.  The corpus is scanned three times
(term counts, postings, comparison).  Postings are dealt out once, by document, and so are the
documents; all steps of the intersection then run where the postings are.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobgov.llm.common import ascii_lower, broadcast_if_small, stored

#: Between words: ASCII controls, white space and punctuation.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MATCH = ("array<struct<item_id:{id},item_start:int,doc_start:int,length:int,exact:boolean>>")


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN), "")


def _document() -> Column:
    """Tells documents apart, also those without an id.  Those that share it are still compared each by itself."""
    return F.xxhash64("doc_id", "text")


def _items(benchmark: DataFrame) -> DataFrame:
    """One row per distinct item text that has words: (item, item_id, item_words)."""
    return stored(benchmark.select("item_id", words(F.col("text")).alias("item_words")).distinct()
                  .where(F.size("item_words") > 0)
                  .withColumn("item", F.xxhash64(F.col("item_id").cast("string"), "item_words")))


def _probes(items: DataFrame, terms: DataFrame, window: int, count: int) -> DataFrame:
    """The ``count`` rarest terms of every window as (term, item, place, need), where
    ``need`` is how many probes have to agree on a place of the item."""
    width = F.least(F.lit(window), F.size("item_words"))
    spread = (items
              .select("item", "item_words", width.alias("width"),
                      F.explode(F.sequence(F.lit(0), F.size("item_words") - width)).alias("first"))
              .select("item", "first",
                      F.posexplode(F.slice("item_words", F.col("first") + 1, F.col("width")))
                      .alias("place", "word"))
              .groupBy("item", "first", F.hash("word").alias("term")).agg(F.min("place").alias("place"))
              .join(terms, "term", "left")
              .groupBy("item", "first")
              .agg(F.slice(F.sort_array(F.collect_list(F.struct(
                  F.coalesce("n", F.lit(0)).alias("n"), "term", "place"))), 1, count).alias("rare")))
    return (spread.select("item", (F.size("rare") > 1).cast("int").alias("more"), "first", F.explode("rare").alias("r"))
            .groupBy(F.col("r.term").alias("term"), "item", (F.col("first") + F.col("r.place")).alias("place"))
            .agg((F.min("more") + 1).alias("need")))


def postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """The positional index of ``documents`` over ``terms``: one row
    (document, term, position) per occurrence, positions from 0."""
    return (documents.select(_document().alias("document"), F.posexplode(words(F.col("text"))).alias("position", "word"))
            .select("document", F.hash("word").alias("term"), "position").join(terms, "term")
            .select("document", "term", "position"))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                            slack: int = 3, near_words: float = 0.8) -> DataFrame:
    """Every document as (doc_id, n_words, matches).

    ``matches`` has a struct (item_id, item_start, doc_start, length, exact) for
    each window of an item found in the document, positions in words from 0.  With
    ``exact`` the words are equal.  Otherwise it is a proximity match: two of the
    item's rare terms stand at their places or up to ``slack`` words off, and at least ``near_words`` of its
    distinct words stand within ``slack`` words around it.

    Null and wordless texts have no words and no matches; items without
    words match nothing; repeated items count once; items with fewer than
    ``window`` words are one window.  Extra columns are ignored.  The result is a stored
    table: a filter on it reads that table and splits no text again.
    """
    items = _items(benchmark)
    number = 48  # bytes of a row of a few numbers
    vocabulary = broadcast_if_small(
        stored(items.select(F.explode("item_words").alias("word")).select(F.hash("word").alias("term")).distinct()), number)
    docs = documents.select("doc_id", "text")
    terms = (docs.select(F.explode(words(F.col("text"))).alias("word")).select(F.hash("word").alias("term"))
             .join(vocabulary, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    lacking = window - ceil(window * near_words)
    probes = stored(_probes(items, stored(terms), window, lacking + 2))
    index = stored(postings(docs, broadcast_if_small(stored(probes.select("term").distinct()), number)))
    nearby = Window.partitionBy("document", "item").orderBy("shift").rangeBetween(-slack, slack)
    places = (index.repartition("document").join(broadcast_if_small(probes, number), "term")
              .select("document", "item", (F.col("position") - F.col("place")).alias("shift"), "place", "need")
              .withColumn("others", F.collect_set("place").over(nearby))
              .where((F.col("need") == 1) | F.exists("others", lambda p: (p != F.col("place")) & (F.abs(p - F.col("place")) < window)))
              .groupBy("document", "item", "shift").agg(F.min("place").alias("first"), F.max("place").alias("last")))
    wordy = F.octet_length(F.concat_ws(" ", "item_words")) + 24 * F.size("item_words") + number
    found = (places.join(broadcast_if_small(items, wordy), "item")
             .groupBy("document")
             .agg(F.collect_list(F.struct("item_id", "item_words", "shift", "first", "last")).alias("places")))

    def compare(place: Column) -> Column:
        """Matches of the windows that hold a probe, with their item laid at one place."""
        length = F.least(F.lit(window), F.size(place["item_words"]))

        def at(first: Column) -> Column:
            start = first + place["shift"]
            wanted = F.slice(place["item_words"], first + 1, length)
            here = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == wanted)
            around = F.slice("words", F.greatest(start - slack, F.lit(0)) + 1, length + 2 * slack)
            near = (F.size(F.array_intersect(wanted, around))
                    >= F.size(F.array_distinct(wanted)) * F.lit(near_words))
            return F.when(here | near, F.struct(
                place["item_id"].alias("item_id"), first.alias("item_start"),
                start.alias("doc_start"), length.alias("length"), here.alias("exact")))

        starts = F.sequence(F.greatest(place["first"] - length + 1, F.lit(0)),
                            F.least(place["last"], F.size(place["item_words"]) - length))
        return F.filter(F.transform(starts, at), lambda m: m.isNotNull())

    none = F.array().cast(MATCH.format(id=items.schema["item_id"].dataType.simpleString()))
    return stored(docs.withColumn("document", _document()).join(found, "document", "left")
                  .select("doc_id", "places", words(F.col("text")).alias("words"))
                  .select("doc_id", F.size("words").cast("long").alias("n_words"),
                          F.coalesce(F.array_distinct(F.flatten(F.transform("places", compare))), none)
                          .alias("matches")))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a phrase match), n_items
    (items with one), items_sha256 (digest of their sorted ids joined by commas),
    contaminated, and n_near_items (items with only proximity matches)."""
    exact = F.filter("matches", lambda m: m["exact"])
    covered = F.flatten(F.transform("hits", lambda m: F.sequence(
        m["doc_start"], m["doc_start"] + m["length"] - 1)))
    ids = lambda c: F.array_distinct(F.filter(
        F.transform(c, lambda m: m["item_id"].cast("string")), lambda i: i.isNotNull()))
    return (find_benchmark_passages(documents, benchmark, window)
            .select("doc_id", "n_words", "matches", exact.alias("hits"))
            .select("doc_id", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
                    F.array_sort(ids("hits")).alias("items"), ids("matches").alias("all_items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"),
                    F.size(F.array_except("all_items", "items")).cast("long").alias("n_near_items")))
