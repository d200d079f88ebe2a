"""Quality by weak supervision: rules vote or abstain, and their agreement tells how far to trust each."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ccdaspark.llm.words import SPACE, word_array
from ccdaspark.sources.tables import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_bare")
WINDOW = 5
FEW = 50
MAX_ROUNDS = 20
SETTLED = 1e-3
# For each rule, the chance that it votes good on good text and bad on bad text: at first, and the bounds
# that keep a rule from turning into its opposite or from deciding alone.
FIRST_TRUST = (0.95, 0.4)
GOOD_BOUNDS = (0.8, 0.995)
BAD_BOUNDS = (0.21, 0.95)
PRIOR_BOUNDS = (0.5, 0.95)


def window_hashes(words: Column) -> Column:
    """Hash of each window of five consecutive words; empty for fewer words."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0))),
                       lambda _, i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))


def repeated_window_words(hashes: Column) -> Column:
    """Number of words inside windows that occur twice or more, given the `window_hashes`.

    Sorting puts equal hashes side by side. The positions of the repeated ones are then walked in order,
    each adding the words not yet counted. Few repeated hashes are looked up one by one; many are
    sorted together with their positions.
    """
    next_to_twin = lambda s: F.filter(s, lambda x, k: F.coalesce(x == F.get(s, k - 1), F.lit(False)))
    repeated = F.array_distinct(F.transform(F.array(F.sort_array(hashes)), next_to_twin)[0])

    def few(dups: Column) -> Column:
        at = F.transform(hashes, lambda h, i: F.when(F.array_contains(dups, h), i))
        return F.array_compact(at)

    def many() -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = lambda s: F.transform(F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False))
                                               | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))), lambda x: x["i"])
        return F.sort_array(F.transform(F.array(by_hash), twins)[0])

    at = F.transform(F.array(repeated), lambda dups: F.when(F.size(dups) <= FEW, few(dups)).otherwise(many()))[0]
    covered = F.aggregate(at, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                          lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n")),
                          lambda s: s["n"])
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules read, as longs; null text counts as empty.

    - n_words, word_chars: words and the code points in them;
    - n_symbols: characters of #*$%&|<>;
    - n_dup_lines: lines with a word that equal an earlier line;
    - n_repeat_words: words in windows of five words found twice or more in the text;
    - n_capitals: runs of capitals, two or more, in words without their small letters and digits;
    - n_marks: runs of two marks other than dots;
    - n_bare: words without a letter or digit, between other words.

    Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \t-\r]"))
    # The text with each run of small letters and digits as one letter: shorter to search, same marks and spaces.
    outline = F.regexp_replace(text, r"[\p{Ll}\p{N}]+", "a")
    measured = docs.withColumns({"_words": word_array(F.col("text")), "_lines": lines, "_outline": outline})
    measured = measured.withColumn("_windows", window_hashes(F.col("_words")))
    without = lambda marks: F.length("_outline") - F.length(F.translate("_outline", marks, ""))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(text) - without(" \t\n\x0b\x0c\r"),
        "n_symbols": without("#*$%&|<>"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_window_words(F.col("_windows")),
        "n_capitals": F.regexp_count("_outline", F.lit(r"\p{Lu}{2,}")),
        "n_marks": F.regexp_count("_outline", F.lit(r"[\p{P}\p{S}&&[^.]]{2}")),
        "n_bare": F.regexp_count("_outline", F.lit(r"[ \t-\r][^ \t-\r\p{L}\p{N}]+(?=[ \t-\r])")),
    }
    return measured.withColumns({k: v.cast("long") for k, v in counts.items()}).drop("_words", "_lines", "_outline", "_windows")


def votes() -> dict[str, Column]:
    """The rules: 1 for good text, 0 for bad, null to abstain."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    vote = lambda bad, good: F.when(bad, 0).when(good, 1)
    length, capitals, marks = F.col("word_chars") / n, F.col("n_capitals") / n, F.col("n_marks") / n
    symbols, repeats, lines = F.col("n_symbols") / n, F.col("n_repeat_words") / n, F.col("n_dup_lines")
    return {
        "long_enough": vote(n < 10, n >= 30),
        "word_length": vote((length < 2) | (length > 15), length.between(3, 12)),
        "symbols": vote(symbols > 0.1, symbols < 0.02),
        "capitals": vote(capitals > 0.4, capitals < 0.1),
        "marks": vote(marks > 0.2, marks < 0.05),
        "bare": vote(F.col("n_bare") / n > 0.15, F.col("n_bare") / n < 0.05),
        "repeats": vote(repeats > 0.2, repeats < 0.05),
        "lines": vote(lines * 20 > n, lines == 0),
    }


def learned_trust(ballots: DataFrame, rules: list[str]) -> tuple[dict[str, tuple[float, float]], float]:
    """Trust in each rule and the share of good documents, by expectation-maximisation over vote patterns.

    `ballots` has the rules' votes and `n`, the documents that voted so. Each round rates every pattern
    with the trust of the round before (`posterior`), then counts how often a rule votes good where the
    text is good, and bad where it is bad. There are at most 3 ** rules patterns, whatever the number
    of documents, and a round brings one row of averages to the driver.
    """
    trust, prior = dict.fromkeys(rules, FIRST_TRUST), 0.8
    for _ in range(MAX_ROUNDS):
        rated = ballots.withColumn("good", posterior(trust, prior) * F.col("n")).withColumn("bad", F.col("n") - F.col("good"))
        sums = {"_prior": F.sum("good") / F.sum("n")}
        for r in rules:
            for side, vote in (("good", 1), ("bad", 0)):
                sums[f"{r}_{side}"] = (F.sum(F.when(F.col(r) == vote, F.col(side)).otherwise(0))
                                       / F.sum(F.when(F.col(r).isNotNull(), F.col(side)).otherwise(0)))
        row = rated.agg(*[v.alias(k) for k, v in sums.items()]).first()
        within = lambda x, first, bounds: min(bounds[1], max(bounds[0], first if x is None else x))
        new = {r: (within(row[f"{r}_good"], FIRST_TRUST[0], GOOD_BOUNDS), within(row[f"{r}_bad"], FIRST_TRUST[1], BAD_BOUNDS))
               for r in rules}
        moved = max(abs(x - y) for r in rules for x, y in zip(new[r], trust[r]))
        trust, prior = new, within(row["_prior"], prior, PRIOR_BOUNDS)
        if moved < SETTLED:
            break
    return trust, prior


def posterior(trust: dict[str, tuple[float, float]], prior: float) -> Column:
    """Probability that a document is good, given its votes, the trust in each rule and the share of good ones."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, (good, bad) in trust.items():
        odds = odds + F.coalesce(F.when(F.col(rule) == 1, math.log(good / (1 - bad)))
                                 .when(F.col(rule) == 0, math.log((1 - good) / bad)), F.lit(0.0))
    return 1 / (1 + F.exp(-odds))


def rate_quality(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add the measures of `text_measures`, `base_failed`, `quality` (0 to 1) and `kept`.

    A document fails the base check with fewer than 10 words or with over a fifth of its words in
    repeated windows. Otherwise it is kept when its quality is at least one half. `docs` needs text;
    null and empty texts fail, repeated rows count each, and an empty table gives an empty result.
    Columns with the names of the results are replaced. The measured rows are written once, with
    the `columns` of `docs` to return (all by default), so leave out the text when it is not needed.
    """
    rules = votes()
    kept = [c for c in (docs.columns if columns is None else columns) if c not in (*MEASURES, "quality", "base_failed", "kept")]
    measured = stored(text_measures(docs).select(*kept, *MEASURES), "quality")
    names = [f"_{r}" for r in rules]
    voted = measured.withColumns({f"_{r}": v for r, v in rules.items()})
    ballots = stored(voted.groupBy(*names).agg(F.count("*").alias("n")), "votes")
    trust, prior = learned_trust(ballots, names)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (voted.withColumn("quality", posterior(trust, prior)).withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality") >= 0.5)).drop(*names))
