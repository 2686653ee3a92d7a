"""Document quality by weak supervision: rules vote and EM weighs their votes.

Each rule looks at figures of the whole text and votes good (1), bad (-1) or
abstains (0). How often a rule is right is not given. It is estimated by
expectation-maximisation from how the votes fall together over all documents,
with one latent class for good documents and one per kind of junk. The
posterior probability that a document is good replaces an all-rules-must-pass
filter. Only the counts of vote patterns (at most 3 to the number of rules)
leave the cluster; figures, votes and posteriors are column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.llm.storage import saved
from acuity.llm.words import BLANK_RUN, evaluated, split_words, text_or_empty, window_hashes
from acuity.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_capitals", "n_marks"]

# A share at or above `bad` votes bad and one at or below `good` votes good.
# (name, numerator, denominator, good, bad)
SHARE_RULES = [
    ("symbols", "n_symbols", "n_words", 0.02, 0.10),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.30),
    ("repeated_words", "n_repeat_words", "n_words", 0.05, 0.20),
    ("capitals", "n_capitals", "word_chars", 0.10, 0.30),
    ("marks", "n_marks", "n_words", 0.05, 0.25),
]
RULES = ["length", "word_length", *[r[0] for r in SHARE_RULES]]


def text_figures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the columns in FIGURES. A NULL text counts as empty, with zeros."""
    text = text_or_empty(text_col)
    df = docs.withColumns({"_words": split_words(text, BLANK_RUN),
                           "_lines": F.filter(F.split(text, "\n"),
                                              lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    df = window_hashes(df, "_words", REPEAT_WINDOW, "_runs", short_as_one=False)
    length = F.char_length(text)

    def count(pattern: str) -> Column:
        return (length - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")

    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count(SYMBOLS),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_capitals": count("[A-Z]"),
        "n_marks": count("[!?]"),
        # Most texts repeat no run of words and skip the sort below.
        "_runs": F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.col("_runs"))
                  .otherwise(F.array().cast("array<bigint>")),
    }).drop("_words", "_lines")
    return _repeated_words(df).drop("_runs", "_sorted", "_starts")


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside a run that occurs twice or more."""
    df = evaluated(df, "_sorted", F.sort_array(F.transform(
        "_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    twin = F.transform("_sorted", lambda e, k: F.when(
        (e["h"] == F.get(F.col("_sorted"), k - 1)["h"])
        | (e["h"] == F.get(F.col("_sorted"), k + 1)["h"]), e["i"]))
    df = evaluated(df, "_starts", F.sort_array(F.array_compact(twin)))
    # Each run start adds the words up to the next start, at most a whole run.
    fresh = F.transform("_starts", lambda s, k: F.least(
        F.lit(REPEAT_WINDOW), F.coalesce(F.get(F.col("_starts"), k + 1) - s, F.lit(REPEAT_WINDOW))))
    return df.withColumn("n_repeat_words",
                         F.aggregate(fresh, F.lit(0).cast("long"), lambda a, x: a + x))


def rule_votes() -> dict[str, Column]:
    """One vote column (-1, 0 or 1) per rule, over the columns in FIGURES."""
    words = F.col("n_words")
    mean = F.col("word_chars") / F.greatest(words, F.lit(1))
    votes = {
        "length": F.when(words < 10, -1).when(words >= 40, 1).otherwise(0),
        "word_length": F.when((mean < 2.5) | (mean > 14), -1).when(mean.between(3, 10), 1).otherwise(0),
    }
    for name, part, whole, good, bad in SHARE_RULES:
        share = F.col(part) / F.greatest(F.col(whole), F.lit(1))
        votes[name] = F.when(share >= bad, -1).when(share <= good, 1).otherwise(0)
    return votes


@dataclass(frozen=True)
class LabelModel:
    """Classes of documents and how each rule votes on them.

    Class 0 is good; class k is the kind of junk that rule k - 1 was written
    for. ``log_vote[c][rule]`` has the log-probabilities of a bad and of a good
    vote. An abstention says nothing.
    """

    log_share: list[float]
    log_vote: list[list[tuple[float, float]]]

    def posterior(self, votes: list[Column]) -> Column:
        """Probability that a document with these votes is good."""
        joint = []
        for share, rules in zip(self.log_share, self.log_vote):
            total = F.lit(share)
            for vote, (bad, good) in zip(votes, rules):
                total = total + F.when(vote < 0, bad).when(vote > 0, good).otherwise(0.0)
            joint.append(F.exp(total))
        return joint[0] / sum(joint[1:], joint[0])


def fit_label_model(patterns: list[tuple[tuple[int, ...], int]], n_rules: int,
                    tolerance: float = 1e-7) -> LabelModel:
    """EM over the counts of vote patterns.

    Votes alone cannot tell a kind of junk that one rule sees from mistakes of
    that rule on good documents. A prior decides there: bad votes on good
    documents are rare, which counts as much as a tenth of all documents, and a
    kind of junk is what its own rule votes against, which counts as much as a
    thousandth. So the votes of the documents set how often a rule is wrong, and
    a document stays if junk of its kind would have more bad votes. No patterns
    (an empty table) leave the prior.
    """
    total = sum(n for _, n in patterns)
    weak = max(1.0, 0.001 * total)
    strong = max(1.0, 0.1 * total)
    prior = [[(0.005, strong)] * n_rules] + [
        [(0.95 if r == k else 0.3, weak) for r in range(n_rules)] for k in range(n_rules)]
    # A pattern starts as good, or as the junk of the rules that vote bad.
    belief = []
    for votes, _ in patterns:
        bad = [float(v < 0) for v in votes]
        belief.append([x / max(1.0, sum(bad)) for x in (float(not any(bad)), *bad)])
    while True:
        mass = [weak] * (n_rules + 1)
        bad = [[p * n for p, n in rules] for rules in prior]
        cast = [[n for _, n in rules] for rules in prior]
        for (votes, n), shares in zip(patterns, belief):
            for c, share in enumerate(shares):
                mass[c] += n * share
                for rule, vote in enumerate(votes):
                    bad[c][rule] += n * share * (vote < 0)
                    cast[c][rule] += n * share * (vote != 0)
        model = LabelModel([math.log(m / sum(mass)) for m in mass],
                           [[(math.log(b / n), math.log1p(-b / n)) for b, n in zip(*rules)]
                            for rules in zip(bad, cast)])
        new = []
        for votes, _ in patterns:
            logs = [share + sum(rules[r][v > 0] for r, v in enumerate(votes) if v)
                    for share, rules in zip(model.log_share, model.log_vote)]
            top = max(logs)
            joint = [math.exp(x - top) for x in logs]
            new.append([x / sum(joint) for x in joint])
        moved = sum(n * abs(x[0] - y[0]) for (_, n), x, y in zip(patterns, new, belief))
        belief = new
        if moved <= tolerance * max(total, 1):
            return model


def learn_label_model(figures: DataFrame) -> LabelModel:
    """Count the vote patterns of all documents and fit the rules' accuracies."""
    votes = [v.alias(name) for name, v in rule_votes().items()]
    counted = figures.select(*votes).groupBy(*RULES).count().collect()
    return fit_label_model([(tuple(r[:-1]), r["count"]) for r in sorted(counted)], len(RULES))


def with_verdict(figures: DataFrame, model: LabelModel, threshold: float = 0.5) -> DataFrame:
    """Add base_failed, quality (the posterior) and kept to a table of figures."""
    base_failed = ((F.col("n_words") < 10)
                   | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    return (figures.withColumn("base_failed", base_failed)
            .withColumn("quality", model.posterior(list(rule_votes().values())))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures, posterior quality and verdict of every document.

    The figures are written once, as narrow rows, and read for both the fit
    and the verdict. NULL and empty texts have zeros and fail the base rules.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    figures = saved(text_figures(docs).drop("text"), "quality-figures")
    return with_verdict(figures, learn_label_model(figures)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged.

    Rows are written once with their figures, which cost far more than to read them again.
    """
    columns = docs.columns
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"),
                        F.col("text"))
    figures = saved(text_figures(inner).drop("text"), "rows-with-figures")
    judged = with_verdict(figures, learn_label_model(figures))
    return judged.where("kept").select("_row.*")
