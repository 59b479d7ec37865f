"""Find benchmark passages in documents by a prefix-filtered set join.

Words are runs of letters, digits and characters beyond ASCII, with A-Z as a-z. A
passage is any ``WINDOW`` neighbouring words of an item; shorter items are one passage.
Where a document contains a passage, its words there are hit.

A passage can only occur where its rarest word occurs. So the items' words are
ordered by how often the documents use them, each passage keeps its rarest word as
the one necessary token, and only document positions with such a token become
candidates. A candidate fixes the alignment of item and document, which bounds the
compared span by the item's length; the words there are then compared exactly.

Defined results: null or empty texts and items have no words and no hits; rows that
repeat an item count once; a null item id is reported as no id but its passages hit;
an empty benchmark leaves every document clean; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.storage import stored

WINDOW = 13
CONTAMINATED_PART = 20  # a document is contaminated when at least one word in this many is hit
BROADCAST_ROWS = 1_000_000

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(text: Column) -> Column:
    """The words in their own case; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _small(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast only if its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _items(benchmark: DataFrame) -> DataFrame:
    words = word_list(F.translate("text", _UPPER, _LOWER))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where("size(words) > 0")
    return items.distinct().withColumn("item", F.xxhash64("item_id", "words"))


def _necessary_tokens(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """word, item, place: for every passage, the place of its rarest word in the item."""
    placed = items.select("item", F.posexplode("words").alias("place", "exact")).withColumn("word", F.lower("exact"))
    vocabulary = _small(stored(placed.select("word").distinct(), "vocabulary"))
    used = docs.select(F.explode(word_list(F.col("text"))).alias("word")).select(F.lower("word").alias("word"))
    counts = used.join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("uses"))
    ranked = placed.join(counts, "word")  # a passage with a word no document uses cannot occur
    ordered = ranked.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("place", "uses", "word"))).alias("known"))
    sized = ordered.join(items.select("item", F.size("words").alias("n")), "item")
    starts = F.sequence(F.lit(0), F.greatest(F.col("n") - window, F.lit(0)))
    span = F.least(F.col("n"), F.lit(window))
    passages = sized.select("item", "known", span.alias("span"), F.explode(starts).alias("start"))
    inside = F.filter("known", lambda w: (w["place"] >= F.col("start")) & (w["place"] < F.col("start") + F.col("span")))
    by_use = F.array_min(F.transform(inside, lambda w: F.struct(w["uses"], w["place"], w["word"])))
    whole = passages.withColumn("inside", inside).where("size(inside) = span").withColumn("rarest", by_use)
    return whole.select("rarest.word", "item", "rarest.place").distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_hit, item_ids (sorted), n_items and contaminated for every document."""
    items = stored(_items(benchmark), "items")
    tokens = _small(stored(_necessary_tokens(items, docs, window), "prefix-tokens"))
    placed = docs.select("doc_id", F.posexplode(word_list(F.col("text"))).alias("at", "word"))
    candidates = (
        placed.select("doc_id", "at", F.lower("word").alias("word"))
        .join(tokens, "word")
        .select("doc_id", "item", (F.col("at") - F.col("place")).alias("shift"))
        .distinct()
        .join(items.select("item", F.size("words").alias("n")), "item")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item", "shift", "n")).alias("candidates"))
    )
    # The document's own words under each candidate; "from" is the item word that the first of them meets.
    compared = F.expr(
        """transform(array(words), w -> transform(candidates, c -> struct(c.item, c.shift, greatest(-c.shift, 0) as from,
           transform(slice(w, greatest(c.shift, 0) + 1, c.n - greatest(-c.shift, 0)), x -> translate(x, upper, lower)) as found)))[0]"""
    )
    checked = stored(
        docs.select("doc_id", word_list(F.col("text")).alias("words"))
        .join(candidates, "doc_id", "left")
        .withColumns({"upper": F.lit(_UPPER), "lower": F.lit(_LOWER)})
        .select("doc_id", F.size("words").cast("long").alias("n_words"), compared.alias("compared")),
        "candidates",
    )
    spans = checked.select("doc_id", F.explode("compared").alias("c")).select("doc_id", "c.*").join(items, "item")
    width = f"least(size(words), {window})"
    occurring = F.expr(
        f"""filter(sequence(0, size(words) - {width}), s -> s >= from and
            slice(words, s + 1, {width}) = slice(found, greatest(s - from, 0) + 1, {width}))"""
    )
    hit = F.expr(f"array_distinct(flatten(transform(starts, s -> sequence(s + shift, s + shift + {width} - 1))))")
    hits = (
        spans.withColumn("starts", occurring)
        .where("size(starts) > 0")
        .select("doc_id", "item", "item_id", hit.alias("hit"))
        .groupBy("doc_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.count_distinct("item").alias("n_items"),
        )
    )
    result = checked.select("doc_id", "n_words").join(hits, "doc_id", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return result.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (CONTAMINATED_PART * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
