"""Quality rules: text statistics and a decision list learned from labels.

The statistics are column expressions, one pass over the texts. The list is
learned by sequential covering. A rule grows condition by condition: each time
the threshold on one statistic that gains most is added, until the rule covers
rejected documents only. Then it is pruned on documents that it did not grow
on, and kept if it is precise there; the documents it covers leave, and the
next rule grows. The result is an ordered CASE expression that a reader can
check.

Learning reads all labelled documents, as counts per statistic and threshold.
What reaches the caller's machine is bounded by statistics times thresholds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.llm.expressions import WHITE, let, words

SYMBOLS = r"#*$%&|<>"


def _repeated_words(tokens: Column, window: int) -> Column:
    """Words that lie in a window of ``window`` words which occurs twice or
    more in the text, each word counted once."""
    def of_hashes(hashes: Column) -> Column:
        def in_order(found: Column) -> Column:
            again = F.filter(found, lambda x, i: (
                (x["hash"] == F.get(found, i - 1)["hash"]) | (x["hash"] == F.get(found, i + 1)["hash"])))
            places = F.sort_array(F.transform(again, lambda x: x["at"]))
            # A window covers what its predecessor has left of its words.
            return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                               lambda a, at: F.struct(
                                   (a["n"] + F.least(F.lit(window), at - a["last"])).alias("n"),
                                   at.alias("last")))["n"]
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(
            F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
            in_order))

    def of_words(own: Column) -> Column:
        last = F.size(own) - window
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
            *[own[i + k] for k in range(window)]))

    return F.when(F.size(tokens) <= window, F.lit(0)).otherwise(
        let(let(F.transform(tokens, lambda w: F.xxhash64(w)), of_words), of_hashes))


def text_statistics(text: Column, window: int = 5) -> dict[str, Column]:
    """Statistics of whole texts, all bigint; a null text counts as empty.

    n_words; word_chars, the code points in words; n_symbols, the characters
    of ``SYMBOLS``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words in windows found more than once in the text.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = let(F.split(whole, "\n"), lambda x: F.filter(x, lambda line: F.length(F.btrim(
        line, F.lit(" \t\x0b\x0c\r"))) > 0))
    counted = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n"), _repeated_words(w, window).cast("long").alias("again")))
    return {
        "_words": counted,
        "word_chars": F.length(F.regexp_replace(whole, WHITE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def with_statistics(docs: DataFrame, keep: Sequence[str], text_column: str = "text",
                    window: int = 5) -> DataFrame:
    """The columns ``keep`` and the statistics of each text."""
    found = docs.select(*keep, *[c.alias(n) for n, c in text_statistics(F.col(text_column), window).items()])
    return found.select(*keep, F.col("_words.n").alias("n_words"), "word_chars", "n_symbols",
                        "n_dup_lines", F.col("_words.again").alias("n_repeat_words"))


def rates() -> dict[str, Column]:
    """What rules are made of: statistics that don't depend on length."""
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {"words": F.col("n_words").cast("double"), "chars_per_word": F.col("word_chars") / n,
            "symbols_per_char": F.col("n_symbols") / chars,
            "repeated_lines_per_word": F.col("n_dup_lines") / n,
            "repeated_words_share": F.col("n_repeat_words") / n}


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """Rejects what meets all conditions."""
    conditions: tuple[Condition, ...]
    precision: float

    def column(self) -> Column:
        out = F.lit(True)
        for condition in self.conditions:
            out &= condition.column()
        return out


def verdict(rules: Sequence[Rule]) -> Column:
    """The number of the first rule that rejects, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(rule.column(), number).otherwise(out)
    return out


def _thresholds(rows: DataFrame, names: Sequence[str], steps: int) -> dict[str, list[float]]:
    """Quantiles of each statistic, of kept and of rejected documents apart,
    since what is to be rejected may be rare."""
    at = [i / steps for i in range(steps)]
    found = rows.groupBy("bad").agg(*[F.percentile_approx(n, at, 10_000).alias(n) for n in names]).collect()
    return {n: sorted({float(x) for row in found for x in row[n] or []}) for n in names}


def learn(rows: DataFrame, names: Sequence[str], key: str, label: str, max_rules: int = 8,
          max_conditions: int = 4, least_precision: float = 0.9, least_rows: int = 5,
          steps: int = 32) -> list[Rule]:
    """A decision list for rows with the statistics ``names`` and a ``label``
    of 1 (keep) or 0 (reject). A third of the rows, by a hash of ``key``,
    prunes and tests the rules; a rule stays if at least ``least_precision``
    of what it rejects there is labelled so. Rows with a null label or
    statistic are left out. Without both labels the list is empty."""
    rows = rows.select(*names, (F.col(label) == 0).alias("bad"),
                       (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("test"))
    rows = rows.dropna()
    cuts = _thresholds(rows, names, steps)

    def place(name: str) -> Column:
        """Among the thresholds; it says which conditions a value meets."""
        if not cuts[name]:
            return F.lit(0)
        return F.size(F.filter(F.array(*map(F.lit, cuts[name])), lambda cut: F.col(name) > cut))

    rows = rows.select("*", F.array(*[F.struct(F.lit(n).alias("name"), place(n).alias("place"))
                                      for n in names]).alias("places")).persist()
    rules: list[Rule] = []

    def grown(left: DataFrame) -> list[Condition]:
        """Add the condition with the greatest gain until no bad row is lost
        for good ones any more."""
        conditions: list[Condition] = []
        covered = left.where(~F.col("test"))
        while len(conditions) < max_conditions:
            counts: dict[str, dict[int, list[int]]] = {n: {} for n in names}
            for name, at, bad, good in (covered.select("bad", F.explode("places").alias("x"))
                                        .groupBy("x.name", "x.place")
                                        .agg(F.count_if("bad"), F.count_if(~F.col("bad"))).collect()):
                counts[name][at] = [bad, good]
            all_bad, all_good = (sum(c[i] for c in counts[names[0]].values()) for i in (0, 1))
            if not all_bad or not all_good:
                break
            best, gain = None, 0.0
            for name in names:
                bad = good = 0
                for at, threshold in enumerate(cuts[name]):
                    now = counts[name].get(at, (0, 0))
                    bad, good = bad + now[0], good + now[1]
                    for above, b, g in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                        if b >= least_rows:
                            new = b * (log2(b / (b + g)) - log2(all_bad / (all_bad + all_good)))
                            if new > gain:
                                best, gain = Condition(name, above, threshold), new
            if best is None:
                break
            conditions.append(best)
            covered = covered.where(best.column())
        return conditions

    while len(rules) < max_rules:
        left = rows.where(verdict(rules).isNull())
        conditions = grown(left)
        if not conditions:
            break
        starts = [Rule(tuple(conditions[:n]), 0.0) for n in range(1, len(conditions) + 1)]
        found = left.where("test").agg(*[F.count_if(r.column() & (F.col("bad") == b))
                                         for r in starts for b in (True, False)]).first()
        worth = [((b - g) / max(b + g, 1), b / max(b + g, 1), b + g, r.conditions)
                 for r, b, g in zip(starts, found[::2], found[1::2])]
        _, precision, n, chosen = max(worth, key=lambda w: w[0])
        if n < least_rows or precision < least_precision:
            break
        rules.append(Rule(chosen, precision))
    rows.unpersist()
    return rules
