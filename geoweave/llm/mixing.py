"""Mix sources to target token shares by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. Among all
rates that give each source (or each value of several columns at once, such as source and language) its
target number of words, the balanced ones stay closest to one in relative entropy, each document weighted by its words. They
have the exponential form exp(sum of the lambdas of the document's values); the lambdas minimise the convex
dual  sum(words * exp(lambdas)) - sum(lambda * target). Its Hessian is diagonal within one column, so the
Newton steps of all values of a column are taken at once, from one distributed sum of words.

Rates become whole copies without a random draw: a source's documents are dealt into
strata of similar number, ordered by length within each, and the fraction of the rate
selects evenly spaced documents. What a source still lacks or has too much is settled with documents of one
stratum, the long ones first and ever shorter ones for what remains. So the words taken meet the target up to about the
shortest document, and a rerun takes the same documents.

Defined results: a null text has no words; null is a source of its own, the last in
order; repeated rows each count; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_RATE = 3.0
STRATUM_ROWS = 4096
NEWTON_STEPS = 120
_STEPS_A_PLAN = 6


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """Add ``target`` to ``source, source_size``: the total shared by weight, none above its cap.

    Sources take the weights in turn, in code point order. What a capped source
    cannot use is shared among the others by weight again. In order of cap per
    weight, the capped sources come first, so running sums give the common level
    of words per weight directly.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighted = weighted.withColumn("cap", F.col("source_size") * max_rate)
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = weighted.withColumn("level", level)
    # From the first source below its cap on, levels only fall.
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.least(F.col("cap"), common * F.col("weight"))).drop("weight", "cap", "level")


def balanced_rates(sized: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """The rate of each combination of the columns that ``targets`` names.

    ``targets`` holds for each of these columns a table of its values with their ``target`` in words. Targets
    must agree: each column's add up to the same total. Where they cannot all be met, the last column's are.
    """
    columns = list(targets)
    cells = sized.groupBy(*columns).agg(F.sum("size").alias("words")).withColumn("log_rate", F.lit(0.0))
    for i, (c, table) in enumerate(targets.items()):
        wanted = table.select(F.col(c).alias(f"value{i}"), F.col("target").alias(f"target{i}"))
        cells = cells.join(wanted, F.col(c).eqNullSafe(F.col(f"value{i}"))).drop(f"value{i}")
    # What has no words, or shall have none, is left out of the sums.
    cells = cells.where(" and ".join(["words > 0", *(f"target{i} > 0" for i in range(len(columns)))]))
    for _ in range(NEWTON_STEPS // _STEPS_A_PLAN):
        error = F.lit(0.0)
        for step in range(_STEPS_A_PLAN):
            for i, c in enumerate(columns):
                mass = F.sum(F.col("words") * F.exp("log_rate")).over(Window.partitionBy(c))
                cells = cells.withColumn("step", (F.col(f"target{i}") - mass) / mass)
                if step == _STEPS_A_PLAN - 1:
                    error = F.greatest(error, F.abs("step"))
                    cells = cells.withColumn("error", error)
                    error = F.col("error")
                cells = cells.withColumn("log_rate", F.col("log_rate") + F.least("step", F.lit(1.0))).drop("step")
        cells = stored(cells, "rates")
        if (cells.agg(F.max("error")).first()[0] or 0.0) < 1e-9:
            break
    return cells.select(*columns, F.exp("log_rate").alias("rate"))


def _settled(rated: DataFrame, max_rate: float) -> DataFrame:
    """``rated`` with copies added or dropped in stratum 0 until each source is as near its target as they allow."""
    gaps = rated.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    gaps = gaps.withColumnRenamed("source", "short_source")
    movable = F.when(F.col("gap") > 0, F.col("copies") + 1 <= max_rate).otherwise(F.col("copies") > 0)
    usable = (F.col("stratum") == 0) & (F.col("size") > 0)
    near = rated.where(usable).join(gaps, F.col("source").eqNullSafe(F.col("short_source"))).where(movable)
    by_length = near.groupBy("short_source", "gap").agg(F.sort_array(F.collect_list(F.struct("size", "place")), asc=False).alias("docs"))
    start = F.struct(F.abs("gap").alias("open"), F.array().cast("array<int>").alias("places"))

    def fill(state: Column, doc: Column) -> Column:
        # A document goes in if that brings the total nearer; the sign of what is open may then turn once, at the end.
        fits = doc["size"] < 2 * state["open"]
        fits = fits & ((doc["size"] <= state["open"]) | (doc["size"] == F.col("docs")[F.size("docs") - 1]["size"]))
        taken = F.struct((state["open"] - doc["size"]).alias("open"), F.array_append(state["places"], doc["place"]).alias("places"))
        return F.when(fits, taken).otherwise(state)

    moved = by_length.select(
        F.col("short_source").alias("moved_source"),
        F.explode(F.aggregate("docs", start, fill)["places"]).alias("moved_place"),
        F.signum("gap").cast("long").alias("move"),
    )
    same = F.col("source").eqNullSafe(F.col("moved_source")) & (F.col("place") == F.col("moved_place")) & (F.col("stratum") == 0)
    settled = rated.join(moved, same, "left").withColumn("copies", F.col("copies") + F.coalesce("move", F.lit(0)))
    return settled.drop("moved_source", "moved_place", "move")


def mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_rate: float = MAX_RATE) -> DataFrame:
    """Add source_size, target, rate and copies to the rows of ``doc_id, source, size``."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(source_targets(totals, weights, max_rate), "targets")
    rates = balanced_rates(sized, {"source": targets}).select(F.col("source").alias("balanced_source"), F.least(F.lit(max_rate), "rate").alias("rate"))
    rates = (
        targets.join(rates, F.col("source").eqNullSafe(F.col("balanced_source")), "left")
        .withColumn("rate", F.coalesce("rate", F.lit(0.0)))
        .withColumn("strata", F.ceil(F.col("n_docs") / STRATUM_ROWS))
        .withColumnRenamed("source", "rated_source")
        .drop("n_docs", "balanced_source")
    )
    rated = sized.join(rates, F.col("source").eqNullSafe(F.col("rated_source"))).drop("rated_source")
    rated = rated.withColumn("stratum", F.pmod(F.xxhash64("doc_id", "size"), F.col("strata")))
    place = F.row_number().over(Window.partitionBy("source", "stratum").orderBy("size", F.xxhash64("doc_id"), "doc_id"))
    part = F.col("rate") - F.floor("rate")
    offset = (0.5 + F.col("stratum") * 0.6180339887498949) % 1.0  # spreads the strata's rounding evenly
    extra = F.floor(F.col("place") * part + offset) - F.floor((F.col("place") - 1) * part + offset)
    rated = rated.withColumn("place", place).withColumn("copies", (F.floor("rate") + extra).cast("long"))
    return _settled(stored(rated, "copies"), max_rate).drop("strata", "stratum", "place")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: its size, copies and words taken."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate"
    )


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, with its own columns."""
    taken = mixed_documents(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.min("copies").alias("taken_copies"))
    rows = docs.select(F.struct("*").alias("row"))  # so that no column can clash
    joined = rows.join(taken.where("taken_copies > 0"), F.col("row.doc_id").eqNullSafe(F.col("taken_id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("taken_copies")))).select("row.*")
