"""Quality rules: a decision list learned from labelled text statistics.

Every text gets a row of statistics, worked out by Spark's own functions.
Sequential covering then learns rules that recognise bad texts: a rule starts
empty and grows by the threshold condition with the highest information gain,
is pruned on rows that it was not grown on, and is kept if it is precise there.
The rows it covers leave the training set and the next rule is learned from the
rest. Each step counts labels by statistic and threshold in one Spark
aggregation, so the driver sees only those counts. The learned list turns into
one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

#: Statistics that conditions may test: counts per 1,000 words or code points.
FEATURES = {
    "mean_word_chars": "1000.0D * word_chars / n_words",
    "symbols_per_char": "1000.0D * n_symbols / word_chars",
    "marks_per_char": "1000.0D * n_marks / word_chars",
    "capitals_per_char": "1000.0D * n_capitals / word_chars",
    "repeats_per_word": "1000.0D * n_repeat_words / n_words",
    "distinct_per_word": "1000.0D * n_distinct_words / n_words",
    "dup_lines_per_word": "1000.0D * n_dup_lines / n_words",
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row``, each input row as a struct, and the statistics of its text.

    Words are runs of characters other than ASCII white space. The statistics
    are n_words, word_chars (code points in words), n_symbols, n_marks (``!``),
    n_capitals, n_distinct_words, n_dup_lines (lines with a
    word that equal an earlier line) and n_repeat_words (words in windows of 8
    that occur twice or more in the text, the first occurrence included), and
    the ratios in FEATURES. A null or empty text has zeros and null ratios.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    # Each step keeps arrays that the next one uses several times as columns of
    # their own, so that Spark computes them once a row.
    trimmed = F.btrim(source, F.lit(" \t\n\x0b\f\r"))
    words = docs.select(F.struct("*").alias("row"), source.alias("t"),
                        F.when(trimmed != "", F.split(trimmed, SPACE)).otherwise(F.array().cast("array<string>")).alias("w"))
    hashed = words.select("row", "t", "w", F.size("w").alias("n"),
                          F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                          F.transform("w", lambda w: F.xxhash64(w)).alias("h"))
    pairs = hashed.select("*", _joined("h", 1).alias("h2"))
    fours = pairs.select("*", _joined("h2", 2).alias("h4"))
    # A window that occurs twice holds five runs of four words that do so too,
    # which few texts have: only they get windows, sorted to find equal ones.
    windows = fours.select("*", F.when(F.size("h4") - F.size(F.array_distinct("h4")) > WINDOW // 2,
                                       _joined("h4", 4)).alias("v"))
    sorted_windows = windows.select("*", F.when(F.size("v") > F.size(F.array_distinct("v")), F.sort_array(
        F.transform("v", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))).alias("s"))
    places = sorted_windows.select("*", F.sort_array(F.transform(F.filter(
        F.transform("s", lambda e, k: F.struct(e["i"].alias("i"), (
            F.coalesce(F.get("s", k - 1)["x"] == e["x"], F.lit(False))
            | F.coalesce(F.get("s", k + 1)["x"] == e["x"], F.lit(False))).alias("twice"))),
        lambda e: e["twice"]), lambda e: e["i"])).alias("p"))
    covered = F.aggregate(F.transform("p", lambda x, k: F.when(k == 0, WINDOW).otherwise(
        F.least(x - F.get("p", k - 1), F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)
    counts = places.select(
        "row", F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("t") - F.length(F.replace("t", F.lit("!"), F.lit("")))).cast("long").alias("n_marks"),
        F.regexp_count("t", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.size(F.array_distinct("h")).cast("long").alias("n_distinct_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    return counts.select("*", *[F.when(F.col("n_words") > 0, F.expr(formula)).alias(name)
                                for name, formula in FEATURES.items()])


def _joined(runs: str, gap: int) -> Column:
    """Hashes of runs twice as long: each joined with the one ``gap`` places later."""
    length = F.greatest(F.size(runs) - gap, F.lit(0))
    return F.zip_with(F.slice(runs, 1, length), F.slice(runs, gap + 1, length), lambda a, b: F.xxhash64(a, b))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a row that meets all conditions of one is bad."""

    rules: tuple[tuple[Condition, ...], ...]

    def verdict(self) -> Column:
        """False from the first rule that holds, true if none does."""
        chosen = F
        for rule in self.rules:
            chosen = chosen.when(_all(rule), F.lit(False))
        return chosen.otherwise(F.lit(True)) if self.rules else F.lit(True)


def _all(rule) -> Column:
    met = F.lit(True)
    for condition in rule:
        met = met & F.coalesce(condition.column(), F.lit(False))
    return met


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def learn_rules(labelled: DataFrame, max_rules: int = 12, max_conditions: int = 4, bins: int = 32,
                min_precision: float = 0.97, min_share: float = 0.002) -> DecisionList:
    """Learn a decision list from text statistics with a boolean ``bad``.

    A third of the rows, chosen by a hash of their statistics, prunes. A rule
    must cover ``min_share`` of the bad pruning rows (three at least) with
    ``min_precision``. Rows whose ``bad`` is null are left out; without bad
    rows the list is empty. ``bins`` thresholds are tried per statistic.
    """
    names = list(FEATURES)
    # Written before it is filtered: Spark would repeat the text work in a filter.
    rows = labelled.select("bad", "n_words", *names,
                           (F.pmod(F.xxhash64("n_words", *names), F.lit(3)) == 0).alias("prunes")).checkpoint()
    rows = rows.where(F.col("bad").isNotNull() & (F.col("n_words") > 0))
    steps = [(k + 1) / (bins + 1) for k in range(bins)]
    cuts = rows.select(*[F.percentile_approx(n, steps, 1000).alias(n) for n in names]).first()
    if cuts[0] is None:
        return DecisionList(())
    cuts = {n: sorted(set(cuts[n])) for n in names}
    rows = rows.withColumn("place", F.array(*[_cuts_below(n, cuts[n]) for n in names])).checkpoint()
    least = max(3, min_share * rows.where("bad and prunes").count())
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < max_rules:
        left = rows.where(DecisionList(tuple(rules)).verdict())
        rule = _grow(left.where(~F.col("prunes")), names, cuts, max_conditions)
        rule = rule and _prune(left.where("prunes"), rule, min_precision, least)
        if not rule:
            break
        rules.append(rule)
    return DecisionList(tuple(rules))


def _cuts_below(name: str, cuts: list[float]) -> Column:
    value = F.col(name)
    return F.size(F.filter(F.lit(cuts), lambda cut: cut < value))


def _grow(rows: DataFrame, names, cuts, max_conditions: int) -> tuple[Condition, ...]:
    rule: tuple[Condition, ...] = ()
    while len(rule) < max_conditions:
        counts: dict = {n: {} for n in names}
        for r in (rows.where(_all(rule)).select("bad", F.posexplode("place").alias("f", "bin"))
                  .groupBy("f", "bin").agg(F.count_if("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect()):
            counts[names[r.f]][r.bin] = (r.bad, r.n - r.bad)
        all_bad = sum(b for b, _ in counts[names[0]].values())
        all_good = sum(g for _, g in counts[names[0]].values())
        if not all_bad or not all_good:
            break
        best, choice = 0.0, None
        for name in names:
            bad = good = 0
            for k, cut in enumerate(cuts[name]):
                b, g = counts[name].get(k, (0, 0))
                bad, good = bad + b, good + g
                for above, gain in ((False, _gain(bad, good, all_bad, all_good)),
                                    (True, _gain(all_bad - bad, all_good - good, all_bad, all_good))):
                    if gain > best + 1e-9:
                        best, choice = gain, Condition(name, above, cut)
        if choice is None:
            break
        rule += (choice,)
    return rule


def _prune(rows: DataFrame, rule, min_precision: float, least: float) -> tuple[Condition, ...]:
    """The shortest beginning of the rule that is as precise as any; none if that is too imprecise."""
    cut = [rule[:k] for k in range(1, len(rule) + 1)]
    found = rows.agg(*[F.count_if(_all(r) & F.col("bad")) for r in cut],
                     *[F.count_if(_all(r) & ~F.col("bad")) for r in cut]).first()
    best = max(range(len(cut)), key=lambda k: ((found[k] - found[k + len(cut)]) / max(1, found[k] + found[k + len(cut)]), -k))
    bad, good = found[best], found[best + len(cut)]
    return cut[best] if bad >= least and bad >= min_precision * (bad + good) else ()


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str = "quality",
                        max_rows: int = 20_000) -> DataFrame:
    """Text statistics and ``bad`` (label 0) of about ``max_rows`` labelled documents.

    Documents are chosen by a hash of their id once more labels than that exist.
    Null ids and labels are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, max_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.col("doc_id").alias("id"), (F.col(label) == 0).alias("bad"))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked) if share < 1 else picked,
                                               F.col("doc_id") == F.col("id"))
    return text_statistics(texts).select("*", F.col("row.bad").alias("bad"))


def judge(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` of every document beside its ``row``.

    The base checks fail texts of under 20 words (null and empty ones too) and
    those with over 30 % of their words in repeated windows.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return text_statistics(docs).select("*", failed.alias("base_failed"), (~failed & rules.verdict()).alias("kept"))


def kept_rows(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns."""
    judged = judge(docs, rules).select("row", "kept", F.monotonically_increasing_id().alias("place"))
    # The row number holds the filter here: below the statistics Spark would work them out again and again.
    return judged.where(F.col("kept") & (F.col("place") >= 0)).select("row.*")
