"""Quality rules: learned decision lists over text statistics.

``text_statistics`` measures every text with built-in functions only.
``learn_rules`` finds an ordered list of rules for low-quality text by sequential
covering: a rule grows by the threshold that best separates the rows it still
covers, is pruned on rows set aside, and the rows it covers leave the search.
``verdict`` turns the list into one conditional column.

All counting is done on a table of distinct threshold bins. It can grow with the labelled
texts, so it stays partitioned, and only sums by feature and bin leave it.

Defined results: a null text has no words; texts without words get shares of 0;
labels without a matching text, null labels and repeated labels (each counts once
per row) are harmless; without labels of both kinds the list is empty and keeps
everything.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.storage import stored

SHARES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word": "word_chars / greatest(n_words, 1)",
}
BINS = (0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 0.98)
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9
MIN_COVERED = 3

# Words in 5-word windows that occur at least twice. Every transform(array(x), name -> ...)[0]
# names a value so that it is computed once: w the words' hashes, v the windows' hashes,
# s the windows sorted by hash, p the starts of repeated windows in order.
_REPEATED_WORDS = """
transform(array(transform(words, x -> xxhash64(x))), w -> if(size(w) < 6, 0L,
 transform(array(transform(sequence(0, size(w) - 5), i -> xxhash64(w[i], w[i+1], w[i+2], w[i+3], w[i+4]))), v ->
  if(size(array_distinct(v)) = size(v), 0L,
   transform(array(sort_array(transform(v, (x, i) -> struct(x as h, i as i)))), s ->
    transform(array(sort_array(transform(
      filter(s, (x, j) -> (j > 0 and s[j-1].h = x.h) or (j < size(s) - 1 and s[j+1].h = x.h)), x -> x.i))), p ->
     aggregate(transform(p, (x, j) -> if(j < size(p) - 1, least(5, p[j+1] - x), 5)), 0L, (a, x) -> a + x))[0])[0]))[0]))[0]
"""


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of each text, in one pass without a shuffle."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED_WORDS).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count("text", F.lit(r"[!?|]")).cast("long").alias("n_marks"),
    )


def with_shares(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: F.expr(f"double({sql})") for name, sql in SHARES.items()})


def base_failed() -> Column:
    """Texts too short or too repetitive for any learned rule to save."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _matches(rule: Rule, edges: dict[str, list[float]]) -> Column:
    """The rule over bin numbers: bin b holds values above edge b-1 and up to edge b."""
    found = F.lit(True)
    for c in rule:
        edge = edges[c.feature].index(c.threshold)
        found &= F.col(c.feature) > edge if c.above else F.col(c.feature) <= edge
    return found


def _centred(binned: DataFrame, rule: Rule, edges: dict[str, list[float]]) -> Rule:
    """Thresholds moved half way to the nearest value that the rule covers, so that it catches no borderline text."""
    nearest = [F.min(f"{c.feature}_least") if c.above else F.max(f"{c.feature}_most") for c in rule]
    values = binned.where(_matches(rule, edges) & (F.col("bad") > 0)).agg(*nearest).first()
    return tuple(c._replace(threshold=(c.threshold + v) / 2) for c, v in zip(rule, values))


def _counts(binned: DataFrame, rule: Rule, edges: dict[str, list[float]]) -> tuple[int, int]:
    row = binned.where(_matches(rule, edges) & (F.col("held") == 1)).agg(F.sum("bad"), F.sum("good")).first()
    return row[0] or 0, row[1] or 0


def _best_condition(binned: DataFrame, rule: Rule, edges: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest gain over what the rule covers now (FOIL's measure)."""
    columns = ", ".join(f"'{f}', {f}" for f in edges)
    rows = (
        binned.where(_matches(rule, edges) & (F.col("held") == 0))
        .select(F.expr(f"stack({len(edges)}, {columns}) as (feature, bin)"), "bad", "good")
        .groupBy("feature", "bin")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .collect()  # one row for each feature and bin
    )
    best, best_gain = None, 0.0
    for feature, cuts in edges.items():
        own = [r for r in rows if r.feature == feature]
        bad, good = sum(r.bad for r in own), sum(r.good for r in own)
        for edge, cut in enumerate(cuts):
            for above in (True, False):
                inside = [r for r in own if (r.bin > edge) == above]
                b, g = sum(r.bad for r in inside), sum(r.good for r in inside)
                if b >= MIN_COVERED and (b, g) != (bad, good):
                    gain = b * (_information(b, g) - _information(bad, good))
                    if gain > best_gain + 1e-9:
                        best, best_gain = Condition(feature, above, cut), gain
    return best


def _information(bad: int, good: int) -> float:
    from math import log2

    return log2((bad + 1) / (bad + good + 2))


def learn_rules(labelled: DataFrame, features: list[str] | None = None, held_out_key: str = "doc_id") -> list[Rule]:
    """Rules for label ``quality`` 0, most precise first, from rows that hold the features."""
    features = features or list(SHARES)
    labelled = labelled.where("quality in (0, 1)")
    quantiles = labelled.agg(*(F.percentile_approx(F.when(F.col("quality") == q, F.col(f)), list(BINS), 10_000).alias(f"{f}_{q}") for f in features for q in (0, 1))).first()
    edges = {f: sorted({*(quantiles[f"{f}_0"] or ()), *(quantiles[f"{f}_1"] or ())}) for f in features}
    edges = {f: cuts for f, cuts in edges.items() if cuts}
    if not edges:
        return []
    bins = [sum(((F.col(f) > c).cast("int") for c in cuts), F.lit(0)).alias(f) for f, cuts in edges.items()]
    values = [F.col(f).alias(f"{f}_value") for f in edges]
    ranges = [g(f"{f}_value").alias(f"{f}_{name}") for f in edges for g, name in ((F.min, "least"), (F.max, "most"))]
    held = (F.pmod(F.xxhash64(held_out_key), F.lit(3)) == 0).cast("int").alias("held")
    binned = stored(
        labelled.select(*bins, *values, held, "quality")
        .groupBy(*edges, "held")
        .agg(F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good"), *ranges),
        "bins",
    )
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS and (found := _best_condition(binned, rule, edges)):
            rule += (found,)
        scored = [(_counts(binned, rule[:n], edges), n) for n in range(1, len(rule) + 1)]
        precise = [((b - g) / (b + g), -n) for (b, g), n in scored if b and b >= MIN_PRECISION * (b + g)]
        if not precise:
            break
        rule = rule[: -max(precise)[1]]
        rules.append(_centred(binned, rule, edges))
        binned = binned.where(~_matches(rule, edges))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False for texts that a rule catches, asked in order; true for all others."""
    result = F
    for rule in rules:
        caught = F.lit(True)
        for condition in rule:
            caught &= condition.column()
        result = result.when(caught, F.lit(False))
    return result.otherwise(F.lit(True)) if rules else F.lit(True)


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every text, by rules learned from four fifths of the labels."""
    measured = with_shares(stored(text_statistics(docs), "statistics"))
    learning = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    rules = learn_rules(measured.where(learning & ~base_failed()).join(labels.select("doc_id", "quality"), "doc_id"))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))
