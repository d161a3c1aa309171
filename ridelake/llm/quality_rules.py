"""Quality rules learned as a decision list by sequential covering.

Rules that tell poor documents are learned one after another. A rule grows by the threshold that best separates
the labelled documents it still covers, is cut back to what holds on documents it has not seen, and takes the documents it covers
out of the search for the next. The list becomes one ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.session import fixed

WORD = r"[^\x20\x09-\x0D]+"
#: Thresholds tried for each statistic, as quantiles of labelled documents.
THRESHOLDS = 40
MOST_RULES, MOST_CONDITIONS = 10, 3
#: A rule must be right for this share of the unseen documents that it covers.
LEAST_PRECISION = 0.9
#: A rule must cover this share of the poor documents.
LEAST_COVER = 0.005


@dataclass(frozen=True)
class Condition:
    """``statistic`` above the threshold, or not."""

    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with counts and ratios of the whole text; a null text counts as empty.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least twice in the text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = docs.withColumns({"_text": whole, "_words": F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))}).drop(text)
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    counted = words.withColumns(
        {
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long"),
            "_marks": F.regexp_count("_text", F.lit(r"[!?]")),
            "_upper": F.regexp_count("_text", F.lit("[A-Z]")),
            "_lines": F.transform(lines, lambda x: F.xxhash64(x)),
        }
    ).drop("_text", "_words")
    windows = F.when(F.size("_hashes") > 2, F.transform(F.sequence(F.lit(0), F.size("_hashes") - 3), lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(3)])))
    counted = counted.withColumns(
        {
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_distinct": F.size(F.array_distinct("_hashes")),
            "_windows": F.coalesce(windows, F.expr("cast(array() as array<bigint>)")),
        }
    ).drop("_lines", "_hashes")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("n_repeat_words", F.when(repeats, _covered(F.col("_windows"))).otherwise(0).cast("long")).drop("_windows")
    each = F.greatest("n_words", F.lit(1))
    return counted.withColumns(
        {
            "word_length": F.col("word_chars") / each,
            "symbols_a_word": F.col("n_symbols") / each,
            "marks_a_word": F.col("_marks") / each,
            "upper_share": F.col("_upper") / F.greatest("word_chars", F.lit(1)),
            "distinct_share": F.col("_distinct") / each,
            "repeat_share": F.col("n_repeat_words") / each,
            "dup_lines_a_word": F.col("n_dup_lines") / each,
        }
    ).drop("_marks", "_upper", "_distinct")


STATISTICS = ("n_words", "word_length", "symbols_a_word", "marks_a_word", "upper_share", "distinct_share", "repeat_share", "dup_lines_a_word")


def _covered(windows: Column) -> Column:
    """Words covered by three-word windows that occur more than once.

    Sorted by value, equal windows are neighbours. In order of position, each covers three words or
    as many as lie before the next.
    """
    bind = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    pairs = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    near = lambda a, j: F.coalesce(F.get(a, j)["w"], F.lit(None).cast("long"))
    twice = lambda a: F.filter(a, lambda x, j: F.coalesce(near(a, j - 1) == x["w"], F.lit(False)) | F.coalesce(near(a, j + 1) == x["w"], F.lit(False)))
    places = bind(pairs, lambda a: F.sort_array(F.transform(twice(a), lambda x: x["i"])))
    widths = lambda p: F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))))
    return bind(places, lambda p: F.aggregate(widths(p), F.lit(0), lambda a, b: a + b))


def _all(conditions: Rule) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c.column()
    return out


def learn_rules(labelled: DataFrame, label: str = "quality") -> list[Rule]:
    """Rules for documents labelled 0, from ``STATISTICS`` of labelled documents; null labels are ignored.

    All labelled rows count; without a document labelled 0 there are no rules. Every step is one aggregation, of which the driver gets two counts for each threshold.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(*STATISTICS, (F.col(label) == 0).alias("poor"))
    rows = fixed(rows.withColumn("unseen", F.pmod(F.xxhash64(*STATISTICS), F.lit(3)) == 0))
    cuts = [k / THRESHOLDS for k in range(THRESHOLDS)]
    quantiles = rows.agg(*[F.percentile_approx(F.col(s).cast("double"), cuts, 1000).alias(s) for s in STATISTICS]).first()
    thresholds = {s: sorted(set(quantiles[s] or [])) for s in STATISTICS}
    poor = rows.where("poor").count()
    rules: list[Rule] = []
    while poor and len(rules) < MOST_RULES:
        left = rows
        for rule in rules:
            left = left.where(~_all(rule))
        rule = _prune(_grow(left.where("not unseen"), thresholds), left.where("unseen"), poor)
        if not rule:
            break
        rules.append(rule)
    return rules


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """Conditions added one by one, each the one that gains most information on poor documents."""
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS:
        step = lambda s: F.size(F.filter(F.lit(thresholds[s]), lambda t: F.col(s) > t))
        bins = F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), step(s).alias("above")) for s in STATISTICS if thresholds[s]]))
        counts = rows.where(_all(rule)).select("poor", bins.alias("b")).groupBy("b.statistic", "b.above", "poor").count().collect()
        best, gain = None, 0.0
        for s in STATISTICS:
            own = [r for r in counts if r["statistic"] == s]
            total = [sum(r["count"] for r in own if r["poor"] == p) for p in (True, False)]
            if not total[0] or not total[1]:
                continue
            for k, threshold in enumerate(thresholds[s]):
                high = [sum(r["count"] for r in own if r["poor"] == p and r["above"] > k) for p in (True, False)]
                for above, (p, n) in ((True, high), (False, [t - h for t, h in zip(total, high)])):
                    if p and (g := p * (log2(p / (p + n)) - log2(total[0] / sum(total)))) > gain:
                        best, gain = Condition(s, above, float(threshold)), g
        if best is None:
            break
        rule = (*rule, best)
    return rule


def _prune(rule: Rule, unseen: DataFrame, poor: int) -> Rule:
    """The shortest beginning of the rule that is most often right on unseen documents; none if it is not right enough."""
    if not rule:
        return ()
    sums = [F.count_if(_all(rule[:k]) & (F.col("poor") == p)) for k in range(1, len(rule) + 1) for p in (True, False)]
    counts = unseen.agg(*[s.alias(f"c{i}") for i, s in enumerate(sums)]).first()
    best = max(range(len(rule)), key=lambda k: ((counts[2 * k] + 1) / (counts[2 * k] + counts[2 * k + 1] + 2), -k))
    right, wrong = counts[2 * best], counts[2 * best + 1]
    enough = right and right / (right + wrong) >= LEAST_PRECISION and 3 * right >= LEAST_COVER * poor
    return rule[: best + 1] if enough else ()


def failed_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that a document fails, from 1; null if it fails none."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_all(rule), number).otherwise(out)
    return out
