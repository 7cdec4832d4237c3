"""Text quality rules: fixed base checks and a learned decision list.

``text_measures`` counts words, symbols, repeated lines and repeated word runs
with DataFrame functions only.  ``learn_decision_list`` then finds, by
sequential covering, short conjunctions of thresholds that single out the
texts marked as poor: a rule is grown on two thirds of the labelled rows,
condition by condition, pruned on the other third, and the rows it covers are
set aside before the next rule is grown.  The list becomes one ordered
``CASE WHEN`` expression, so applying it needs no model at run time.

Defined results: a null or empty text has no words and fails the base checks;
without labelled rows the list is empty and only the base checks decide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.tables import WORD, saved

WINDOW = 5                     # words in a run that counts as repeated
SYMBOLS = "#*$%&|<>"
BLANKS = r"[\\x20\\x09-\\x0D]+"  # as written inside a SQL string

# Rates the decision list may test, from the columns of text_measures.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of its whole texts as further columns.

    n_repeat_words counts the words inside five-word windows that occur twice
    or more in the text, first occurrences included.  Windows are compared by
    64-bit hashes; only texts whose hashes repeat are sorted to find where.
    """
    t, w, h, s = "_text", "_words", "_hashes", "_ordered"
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn(t, body).withColumn(w, F.expr(f"regexp_extract_all({t}, '{_sql(WORD)}', 0)"))
    parts = ", ".join(f"get({w}, i + {k})" for k in range(WINDOW))
    out = out.withColumn(h, F.expr(
        f"CASE WHEN size({w}) >= {WINDOW} THEN transform(sequence(0, size({w}) - {WINDOW}), "
        f"i -> xxhash64({parts})) ELSE array() END"))
    out = out.withColumn(s, F.expr(
        f"CASE WHEN size(array_distinct({h})) < size({h}) "
        f"THEN sort_array(transform({h}, (x, i) -> struct(x AS h, i AS i))) END"))
    starts = (f"array_sort(transform(filter({s}, (x, k) -> coalesce(get({s}, k - 1).h = x.h, false) "
              f"OR coalesce(get({s}, k + 1).h = x.h, false)), x -> x.i))")
    covered = (f"aggregate({starts}, named_struct('n', 0L, 'upto', 0), (a, i) -> named_struct("
               f"'n', a.n + {WINDOW} - greatest(0, a.upto - i), 'upto', i + {WINDOW}), a -> a.n)")
    lines = "_lines"
    out = out.withColumn(lines, F.expr(f"filter(split({t}, '\\n', -1), x -> x rlike '{_sql(WORD)}')"))
    length = f"char_length({t})"
    return out.selectExpr(
        *[f"`{c}`" for c in docs.columns],
        f"CAST(size({w}) AS BIGINT) AS n_words",
        f"CAST(char_length(regexp_replace({t}, '{BLANKS}', '')) AS BIGINT) AS word_chars",
        f"CAST({length} - char_length(translate({t}, '{SYMBOLS}', '')) AS BIGINT) AS n_symbols",
        f"CAST(size({lines}) - size(array_distinct({lines})) AS BIGINT) AS n_dup_lines",
        f"CASE WHEN {s} IS NULL THEN 0L ELSE {covered} END AS n_repeat_words",
        f"CAST({length} - char_length(translate({t}, '!', '')) AS BIGINT) AS n_exclamations",
        f"CAST({length} - char_length(translate({t}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '')) AS BIGINT) AS n_capitals")


def _sql(pattern: str) -> str:
    return pattern.replace("\\", "\\\\")


def base_failed() -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or not above) its threshold number ``cut``."""

    feature: int
    cut: int
    above: bool

    def holds(self, bins: tuple[int, ...]) -> bool:
        return (bins[self.feature] > self.cut) == self.above


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; a text is rejected by the first rule that covers it."""

    thresholds: dict[str, list[float]]
    rules: list[list[Condition]]

    def describe(self, rule: list[Condition]) -> str:
        names = list(self.thresholds)
        return " AND ".join(
            f"{names[c.feature]} {'>' if c.above else '<='} {self.thresholds[names[c.feature]][c.cut]:.6g}"
            for c in rule)

    def rejecting_rule(self) -> Column:
        """The text of the first rule that covers a row, null when none does."""
        names, out = list(self.thresholds), None
        for rule in self.rules:
            cond = F.lit(True)
            for c in rule:
                name = names[c.feature]
                over = F.expr(FEATURES[name]) > self.thresholds[name][c.cut]
                cond = cond & (over if c.above else ~over)
            out = (F if out is None else out).when(cond, self.describe(rule))
        return F.lit(None).cast("string") if out is None else out


def learn_decision_list(measures: DataFrame, label: str, key: str, max_rules: int = 12,
                        max_conditions: int = 3, min_precision: float = 0.95) -> DecisionList:
    """Learn to reject rows whose ``label`` is 0 while keeping those with 1.

    The labelled rows are reduced to counts per combination of threshold bins.
    With three cut points on each of six features these are at most 8192 rows,
    however many texts there are; the covering loop runs on them.
    """
    rows = measures.where(F.col(label).isin(0, 1)).select(
        F.col(label).alias("good"), (F.abs(F.xxhash64(key)) % 3 == 0).alias("held"),
        *[F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()])
    # Cut points lie midway between quantiles of the poor rows and far quantiles of the good ones.
    cuts = rows.groupBy().agg(*[
        F.array_union(F.percentile_approx(F.when(F.col("good") == 0, F.col(n)), [0.1, 0.5]),
                      F.percentile_approx(F.when(F.col("good") == 1, F.col(n)), [0.002, 0.998])).alias(n)
        for n in FEATURES]).first()
    marks = {n: sorted(set(cuts[n] or [])) for n in FEATURES}
    thresholds = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in marks.items()}
    bins = [sum(((F.col(n) > t).cast("int") for t in ts), F.lit(0)).alias(n) for n, ts in thresholds.items()]
    counts = rows.select("good", "held", *bins).groupBy("held", *FEATURES).agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("poor")).collect()
    cells = [(tuple(r[n] for n in FEATURES), r["good"], r["poor"], r["held"]) for r in counts]
    return DecisionList(thresholds, _cover(cells, thresholds, max_rules, max_conditions, min_precision))


def _totals(cells: list, rule: list[Condition]) -> tuple[int, int]:
    hit = [c for c in cells if all(x.holds(c[0]) for x in rule)]
    return sum(c[1] for c in hit), sum(c[2] for c in hit)


def _cover(cells: list, thresholds: dict, max_rules: int, max_conditions: int,
           min_precision: float) -> list[list[Condition]]:
    options = [Condition(f, k, above) for f, ts in enumerate(thresholds.values())
               for k in range(len(ts)) for above in (True, False)]
    rules: list[list[Condition]] = []
    while options and len(rules) < max_rules:
        grow, prune = [c for c in cells if not c[3]], [c for c in cells if c[3]]
        rule: list[Condition] = []
        good, poor = _totals(grow, rule)
        while poor and good and len(rule) < max_conditions:
            before = math.log2(poor / (poor + good))
            best = max(options, key=lambda c: _gain(_totals(grow, [*rule, c]), before))
            if _gain(_totals(grow, [*rule, best]), before) <= 0:
                break
            rule.append(best)
            good, poor = _totals(grow, rule)
        while len(rule) > 1 and _worth(_totals(prune, rule[:-1])) >= _worth(_totals(prune, rule)):
            rule.pop()
        good, poor = _totals(cells, rule)
        if not rule or poor < 5 or poor < min_precision * (poor + good):
            break
        rules.append(rule)
        cells = [c for c in cells if not all(x.holds(c[0]) for x in rule)]
    return rules


def _gain(totals: tuple[int, int], before: float) -> float:
    good, poor = totals
    return poor * (math.log2(poor / (poor + good)) - before) if poor else 0.0


def _worth(totals: tuple[int, int]) -> float:
    good, poor = totals
    return (poor - good) / (poor + good) if poor + good else -1.0


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
          text: str = "text", keep_rows: bool = False) -> DataFrame:
    """Measure every text, learn the list from the labelled ones, and decide.

    Adds the measures, ``base_failed``, ``rule`` (the rule that rejects the
    text, null if none) and ``kept``.  The measured table is saved once; both
    the learning and the verdicts read it.  With ``keep_rows`` the rows of
    ``docs`` come along as the struct ``document``.
    """
    whole = [F.struct(*docs.columns).alias("document")] if keep_rows else []
    measured = saved(text_measures(docs.select(key, text, *whole), text).drop(text), "text_measures")
    marked = labels.groupBy(key).agg(F.max(label).alias("_label"))
    known = measured.select(key, *[c for c in measured.columns if c.startswith("n_") or c == "word_chars"])
    chosen = learn_decision_list(known.where(~base_failed()).join(marked, key), "_label", key)
    return (measured.withColumn("base_failed", base_failed())
            .withColumn("rule", chosen.rejecting_rule())
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
