"""Quality rules learned as a decision list.

Sequential covering: a rule is a conjunction of threshold tests on text
statistics that mostly low-quality texts pass. Each rule grows by the test
with the best information gain, is pruned on rows held back from growing, and
covers its texts; the next rule is learned from what is left. The list becomes
one ordered conditional expression. Growth needs only a histogram per
statistic, which Spark aggregates from all labelled rows.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_statistics import COUNTS, shares, text_statistics
from farebox.session import reliable_checkpoint

EDGES = 40
MAX_RULES = 8
MAX_TESTS = 4
MIN_PRECISION = 0.8
MIN_TEXTS = 3


class Test(NamedTuple):
    """``statistic >= edge``, or ``statistic < edge`` when ``above`` is false."""

    statistic: str
    edge: float
    above: bool

    def column(self) -> Column:
        return F.col(self.statistic) >= self.edge if self.above else F.col(self.statistic) < self.edge


Rule = list[Test]


def passes(rule: Rule) -> Column:
    """True where a row passes every test of the rule."""
    condition = F.lit(True)
    for test in rule:
        condition = condition & test.column()
    return condition


def learn_rules(rows: DataFrame, statistics: list[str], bad: str = "bad", fold: str = "fold") -> list[Rule]:
    """Rules that pick rows whose 0/1 column ``bad`` is 1, in the order learned.

    ``fold`` holds 0, 1 or 2; rows of fold 2 prune and judge what the others
    grew. Rows with a null label are ignored; without bad rows there are no rules.
    """
    rows = rows.where(F.col(bad).isNotNull())
    cuts = rows.agg(*(F.percentile_approx(s, [k / EDGES for k in range(1, EDGES)], 10_000).alias(s)
                      for s in statistics)).first()
    edges = {s: sorted(set(cuts[s] or [])) for s in statistics}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule = _grow(rows.where(F.col(fold) < 2), edges, bad)
        rule = _prune(rows.where(F.col(fold) == 2), rule, bad) if rule else []
        if not rule:
            return rules
        rules.append(rule)
        rows = rows.where(~passes(rule))
    return rules


def _grow(rows: DataFrame, edges: dict[str, list[float]], bad: str) -> Rule:
    rule: Rule = []
    while len(rule) < MAX_TESTS:
        bins = [F.struct(F.lit(s).alias("statistic"), _bin(F.col(s), cuts).alias("bin"))
                for s, cuts in edges.items() if cuts]
        if not bins:
            return []
        histogram = (rows.where(passes(rule)).select(bad, F.explode(F.array(*bins)).alias("at"))
                     .groupBy("at").agg(F.sum(bad).alias("bad"), F.count(F.lit(1)).alias("n")).collect())
        best = _best_test(edges, {(r["at"]["statistic"], r["at"]["bin"]): (r["bad"], r["n"]) for r in histogram})
        if best is None:
            return rule
        rule.append(best)
    return rule


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the cuts ``value`` reaches."""
    return F.size(F.filter(F.lit(cuts), lambda cut: cut <= value))


def _best_test(edges: dict[str, list[float]], histogram: dict[tuple[str, int], tuple[int, int]]) -> Test | None:
    """The test with the largest gain ``bad covered * (bits before - bits after)``; None if nothing gains."""
    best, gain = None, 1e-9
    for statistic, cuts in edges.items():
        counts = [histogram.get((statistic, k), (0, 0)) for k in range(len(cuts) + 1)]
        all_bad, all_rows = (sum(c) for c in zip(*counts))
        if not all_bad or all_bad == all_rows:
            continue
        below_bad = below_rows = 0
        for edge, (bad, rows) in zip(cuts, counts):
            below_bad, below_rows = below_bad + bad, below_rows + rows
            for above, p, n in ((False, below_bad, below_rows), (True, all_bad - below_bad, all_rows - below_rows)):
                if p >= MIN_TEXTS and p * (log2(p / n) - log2(all_bad / all_rows)) > gain:
                    best, gain = Test(statistic, edge, above), p * (log2(p / n) - log2(all_bad / all_rows))
    return best


def _prune(rows: DataFrame, rule: Rule, bad: str) -> Rule:
    """The leading tests of ``rule`` that separate held-back rows best; [] if none is precise enough."""
    prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
    sums = rows.agg(*(F.struct(F.sum(F.when(passes(p), F.col(bad))), F.count(F.when(passes(p), 1)))
                      for p in prefixes)).first()
    scored = [((2 * p - n) / n, -len(tests), tests) for tests, (p, n) in zip(prefixes, sums)
              if n and p >= MIN_TEXTS and p / n >= MIN_PRECISION]
    return max(scored, key=lambda s: s[:2])[2] if scored else []


def first_rule(rules: list[Rule]) -> Column:
    """Position in the list of the first rule a row passes, null if none."""
    chosen = F.lit(None).cast("int")
    for k in range(len(rules) - 1, -1, -1):
        chosen = F.when(passes(rules[k]), k).otherwise(chosen)
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its counts, ``base_failed``, ``kept``, ``rule`` and the columns ``keep``.

    The counts are those of ``text_statistics``; the ones the base test reads stand first.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated
    windows. ``rule`` is the position of the learned rule that rejects the text,
    else null. Rules are learned from rows of ``labels`` (``doc_id``, ``quality``
    1 or 0) that match a row of ``docs``; without any, only the base test holds.
    Null or empty texts fail it. Other columns are ignored.
    """
    stats = reliable_checkpoint(text_statistics(docs, keep))
    measures = shares(stats)
    marked = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled = reliable_checkpoint(
        stats.withColumn("base_failed", _base_failed()).where("NOT base_failed").join(marked, "doc_id")
        .select((1 - F.col("quality")).alias("bad"), F.pmod(F.xxhash64("doc_id"), F.lit(3)).alias("fold"),
                *(c.alias(s) for s, c in measures.items())))
    rules = learn_rules(labelled, list(measures))
    judged = stats.withColumns(measures).withColumns({"base_failed": _base_failed(), "rule": first_rule(rules)})
    return judged.select("doc_id", *COUNTS[:5], "base_failed",
                         (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule", *COUNTS[5:], *keep)


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
