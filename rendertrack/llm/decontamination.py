"""Find benchmark passages in a corpus.

Text is compared by its words, with A to Z in lower case. Each benchmark item
is cut into windows of ten words in a row (a shorter item is one window), and
a window occurs in a document where all its words stand there in a row.

The search is a prefix-filtered set join. A window must be contained whole, so
its prefix is a single word, and the rarest one is the best choice: words are
counted over all documents, and each window is looked up by its rarest word
only. Where that word turns up, the window must fit between the ends of the
document, and then its words are compared. All of that happens in one pass
over the documents, next to the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rendertrack.llm.rows import ascii_lower, row_key, written

WINDOW = 10

#: Windows sent to all executors at once (some 100 MB); a larger benchmark is
#: searched for in several passes.
WINDOWS_PER_PASS = 500_000

#: What stands between words, once A to Z are in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, -1), "")


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of all items (``window``) with their ``items``, and a
    hash of these (``listed``) to stand for them, however many they are."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    placed = items.select("item_id", "words", F.explode(starts).alias("at"))
    cut = placed.select("item_id", F.slice("words", F.col("at"), window).alias("window"))
    held = cut.groupBy("window").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return held.withColumn("listed", F.unhex(F.md5(F.to_json("items"))))


def with_rarest_word(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Each window with its rarest word over all documents (``anchor``) and the
    word's place in it (``shift``). Windows with a word that no document has
    can't occur and are left out."""
    placed = windows.select("window", "listed", F.posexplode("window").alias("shift", "word"))
    wanted = F.broadcast(placed.select("word").distinct())
    words = texts.select(F.explode("words").alias("word"))
    counted = words.join(wanted, "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct("n", F.col("word").alias("anchor"), "shift")).alias("rarest")
    known = placed.join(counted, "word").groupBy("window").agg(
        rarest, F.first("listed").alias("listed"), F.count("*").alias("known")
    )
    return known.where(F.col("known") == F.size("window")).select("window", "listed", "rarest.anchor", "rarest.shift")


def occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where windows occur: a row for each, with ``start``, ``end`` and
    ``listed``, and one more row for each document, in which these are null.

    That row comes from an empty word put after the last one, so that a single
    pass also yields the documents without any hit.
    """
    none = {name: F.lit(None).cast(kind) for name, kind in windows.dtypes}
    own_row = windows.sparkSession.range(1).select(*[v.alias(k) for k, v in (none | {"anchor": F.lit("")}).items()])
    wanted = F.broadcast(windows.unionByName(own_row))
    words = texts.select("*", F.posexplode(F.array_append("words", F.lit(""))).alias("at", "word"))

    start, size = F.col("at") - F.col("shift"), F.size("window")
    fits = (start >= 0) & (start + size <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.greatest(size, F.lit(0))) == F.col("window")
    found = words.join(wanted, (F.col("word") == F.col("anchor")) & (F.col("window").isNull() | (fits & same)))
    return found.select(
        "doc_id", "text_hash", F.size("words").alias("n_words"), start.alias("start"), (start + size).alias("end"), "listed"
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window) and ``items``, the ids
    of the items that occur, sorted as strings.

    Null and empty texts have no words and no hits. An item without an id marks
    words but isn't listed. An empty benchmark finds nothing.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    windows = written(item_windows(benchmark, window), "benchmark-windows")
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    found = []
    for i in range(passes):
        share = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i)
        found.append(occurrences(texts, written(with_rarest_word(share, texts), "benchmark-words")))

    own = F.col("start").isNull()
    by_document = reduce(DataFrame.unionByName, found).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(own, 1)).alias("rows"),
        F.sort_array(F.collect_set(F.when(~own, F.struct("start", "end")))).alias("spans"),
        F.collect_set("listed").alias("lists"),
    )
    by_document = written(by_document.withColumn("key", F.struct("doc_id", "text_hash")), "passages")
    lists = windows.select("listed", "items").dropDuplicates(["listed"])
    named = by_document.select("key", F.explode("lists").alias("listed")).join(lists, "listed").groupBy("key")
    named = named.agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))

    each_row = by_document.join(named, "key", "left").withColumn(
        "row", F.explode(F.sequence(F.lit(1), (F.col("rows") / passes).cast("int")))
    )
    return each_row.select(
        "doc_id",
        "text_hash",
        "n_words",
        covered(F.col("spans")).alias("n_hit"),
        F.sort_array(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
    )


def covered(spans: Column) -> Column:
    """How many places sorted spans cover together."""
    nothing = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], so_far["upto"]), F.lit(0))
        return F.struct(F.greatest(span["end"], so_far["upto"]).alias("upto"), (so_far["n"] + more).alias("n"))

    return F.aggregate(spans, nothing, add, lambda so_far: so_far["n"])


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs."""
    hit = find_passages(docs, benchmark, window).where(F.col("n_hit") > 0)
    hit = hit.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(hit, "key", "left_anti").select("row.*")
