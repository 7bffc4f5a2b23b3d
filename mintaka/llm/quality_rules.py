"""Document quality by weak supervision: rules vote, and their accuracies are learnt without labels.

Each rule looks at one figure of a document and votes good (1), bad (-1) or
abstains (0).  Documents with the same votes are counted together, which
leaves a table whose size depends on the number of rules alone.  Expectation
maximisation over that table estimates how often each rule votes each way
on good and on bad documents; a document's verdict is the probability that
it is good, given all of its votes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintaka.llm.durable import written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _share(top: Column, bottom: Column) -> Column:
    return F.coalesce(F.try_divide(top, bottom), F.lit(0.0))


def rule_votes(f: Column) -> dict[str, Column]:
    """Each rule's vote on the figures ``f``: 1 for good, -1 for bad, 0 to abstain.

    A rule that looks for one kind of junk abstains where it finds none: its
    silence says little, as other kinds are left to other rules.
    """
    symbols = _share(f["n_symbols"], f["word_chars"])
    capitals = _share(f["n_capitals"], f["word_chars"])
    shouts = _share(f["n_shouts"], f["n_words"])
    repeats = _share(f["n_repeat_words"], f["n_words"])
    stutters = _share(f["n_stutters"], f["n_words"])
    lines = _share(f["n_dup_lines"], f["n_lines"])
    length = _share(f["word_chars"], f["n_words"])
    bad = {
        "symbols": symbols >= 0.05,
        "capitals": capitals >= 0.3,
        "shouts": shouts >= 0.1,
        "repeated_words": repeats >= 0.25,
        "stuttered_words": stutters >= 0.1,
        "repeated_lines": lines >= 0.5,
    }
    good = {
        "plain_characters": (symbols < 0.02) & (capitals < 0.15) & (shouts < 0.02),
        "flowing_words": (repeats < 0.25) & (stutters < 0.1),
        "usual_words": length.between(3, 10) & (f["n_words"] >= MIN_WORDS),
    }
    return {k: F.when(v, -1).otherwise(0) for k, v in bad.items()} | {k: F.when(v, 1).otherwise(0) for k, v in good.items()}


#: Rules that vote bad or abstain, and rules that vote good or abstain.
JUNK_RULES = ("symbols", "capitals", "shouts", "repeated_words", "stuttered_words", "repeated_lines")
PRAISE_RULES = ("plain_characters", "flowing_words", "usual_words")
RULES = JUNK_RULES + PRAISE_RULES
#: How likely a rule is to vote on a good and on a bad document; counts as one document of each.
PRIOR = {x: (0.01, 0.3) for x in JUNK_RULES} | {x: (0.9, 0.5) for x in PRAISE_RULES}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(s: Column) -> Column:
            twice = F.filter(
                s,
                lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]),
            )
            starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
                lambda a: a["n"],
            )

        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, _let(placed, count)).otherwise(0)

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    )
    return F.when(F.size(words) > WINDOW, _let(windows, covered)).otherwise(0)


def figures(text: Column) -> Column:
    """Struct of what the rules look at; a null text counts as empty.

    Words are runs of anything but ASCII white space; all counts cover the
    whole text.
    """
    text = F.coalesce(text, F.lit(""))

    def count(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
        stutters = F.filter(words, lambda w, i: F.get(words, i - 1) == w)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.struct(
                F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")
            )).alias("lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
            F.regexp_count(text, F.lit("!!")).alias("n_shouts"),
            F.size(stutters).alias("n_stutters"),
        )

    counted = _let(F.filter(F.split(text, SPACE), lambda w: w != ""), count)
    return _let(
        counted,
        lambda c: c.withField("n_lines", c["lines"]["n"]).withField("n_dup_lines", c["lines"]["again"].cast("long")),
    )


def base_failed(f: Column) -> Column:
    """Documents that fail outright: under 20 words, or over 30% of the words repeated in windows."""
    return (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > MAX_REPEAT_PERCENT * f["n_words"])


@dataclass(frozen=True)
class Model:
    """Share of good documents, and for each rule the log odds that its silence and its vote add to good."""

    good_share: float
    log_odds: dict[str, tuple[float, float]]

    def probability(self, votes: dict[str, Column]) -> Column:
        """Probability that a document is good, given its votes.

        The odds stand in one constant array, so every round of fitting runs
        the same generated code.
        """
        start = math.log(self.good_share / (1 - self.good_share))
        odds = F.array(*(F.lit(x) for x in (start, *(x for pair in self.log_odds.values() for x in pair))))
        total = F.get(odds, F.lit(0))
        for i, name in enumerate(self.log_odds):
            total = total + F.get(odds, F.abs(votes[name]) + 2 * i + 1)
        return 1 / (1 + F.exp(-total))


def estimated(good: float, bad: float, voted: dict[str, tuple[float, float]]) -> Model:
    """The model after ``good`` and ``bad`` documents, on which each rule voted as often as ``voted`` says."""
    odds = {}
    for x, prior in PRIOR.items():
        p, q = ((v + start) / (n + 1) for v, start, n in zip(voted.get(x, (0, 0)), prior, (good, bad)))
        odds[x] = (math.log((1 - p) / (1 - q)), math.log(p / q))
    return Model((good + 4) / (good + bad + 5), odds)


def fit(votes: DataFrame, rounds: int = 50, tolerance: float = 1e-4) -> Model:
    """Estimate the rules' accuracies from a table with one vote column per rule.

    The votes are first counted by pattern (2 to the number of rules at
    most); every round is one aggregate over that table with a row for each
    vote of each rule.
    An empty table leaves the starting estimate.
    """
    patterns = written(votes.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "quality_votes").coalesce(1)
    model = estimated(0, 0, {})
    for _ in range(rounds):
        weighed = patterns.withColumn("p", model.probability({x: F.col(x) for x in RULES}))
        by_vote = (
            weighed.select("n", "p", F.posexplode(F.array(F.lit(1), *RULES)).alias("rule", "vote"))
            .where("vote != 0")
            .groupBy("rule")
            .agg(F.sum(F.col("n") * F.col("p")).alias("good"), F.sum(F.col("n") * (1 - F.col("p"))).alias("bad"))
        )
        got = {r["rule"]: (r["good"], r["bad"]) for r in by_vote.collect()}
        if not got:
            break
        before = model
        # the leading constant counts every document once
        model = estimated(*got[0], {x: got[i] for i, x in enumerate(RULES, 1) if i in got})
        if max(abs(a - b) for x in RULES for a, b in zip(model.log_odds[x], before.log_odds[x])) < tolerance:
            break
    return model


def judged(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] | None = None, threshold: float = 0.5) -> DataFrame:
    """(doc, figures, base_failed, quality, kept) of every row.

    ``doc`` is a struct of the row's columns (or of those named in ``keep``),
    so no column name can clash.  ``quality`` is the probability that the
    document is good; ``kept`` asks for ``threshold`` or more and that the
    document does not fail outright.  Null and empty texts have no words and
    fail; repeated rows get the same verdict.
    """
    columns = docs.columns if keep is None else keep
    measured = written(
        docs.select(F.struct(*columns).alias("doc"), figures(F.col(text_col)).alias("figures")), "quality_figures"
    )
    votes = rule_votes(F.col("figures"))
    model = fit(measured.select(*(v.alias(k) for k, v in votes.items())))
    failed = base_failed(F.col("figures"))
    quality = model.probability(votes)
    return measured.select(
        "doc", "figures", failed.alias("base_failed"), quality.alias("quality"), (~failed & (quality >= threshold)).alias("kept")
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return judged(docs).where("kept").select("doc.*")
