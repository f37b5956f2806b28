"""Document quality from rules that vote, weighted by how reliable they prove.

Instead of dropping a document that fails any one rule, every rule votes good
(1), bad (-1) or abstains (0).  Expectation-maximisation then estimates, from
agreement alone, how accurate each rule is on good and on bad documents, and
each document gets the probability that it is good.  All rows are handled in
DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged

BLANKS = " \t\n\x0b\f\r"
WORD_CHAR = r"[^\x20\x09-\x0D]"
WINDOW = 3
#: Last characters of a line that closes a sentence, quotes and brackets included.
SENTENCE_ENDS = ".!?:;…。！？\"'”’»)"

#: What ``text_measures`` counts.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_capitals", "n_marks", "n_ended_lines")


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the counts in ``MEASURES`` for each row; null text counts as empty.

    Words are runs without ASCII white space.  A repeated word lies in a
    window of three words that the text holds at least twice.  A duplicate
    line has a word and equals an earlier line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = F.btrim(text, F.lit(BLANKS))
    split = docs.select(
        F.col(id_col).alias("id"), text.alias("text"),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR)).alias("lines"),
    )
    hashed = split.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    windows = hashed.withColumn("windows", F.slice(
        F.transform("hashes", lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))),
        1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))))
    # Most texts repeat no window; only the others are sorted to find where.
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    repeated = ordered.withColumn("starts", F.sort_array(F.transform(
        F.filter("ordered", lambda w, i: (w["hash"] == F.get("ordered", i - 1)["hash"])
                 | (w["hash"] == F.get("ordered", i + 1)["hash"])),
        lambda w: w["at"])))
    covered = F.transform("starts", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW))))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    return repeated.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")
        .alias("n_repeat_words"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"[\p{P}\p{S}\p{N}]").alias("n_marks"),
        F.size(F.filter("lines", lambda line: F.right(F.rtrim(line), F.lit(1)).isin(list(SENTENCE_ENDS)))).cast("long")
        .alias("n_ended_lines"),
    )


def vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def _over(part: str, whole: str, share: float) -> Column:
    return F.col(part) > F.col(whole) * share


def text_votes() -> dict[str, Column]:
    """The rules on text, over the columns of ``text_measures``."""
    return {
        "symbols": vote(~_over("n_symbols", "n_words", 0.02), _over("n_symbols", "n_words", 0.1)),
        "repeats": vote(~_over("n_repeat_words", "n_words", 0.1), _over("n_repeat_words", "n_words", 0.4)),
        "same_lines": vote(F.col("n_dup_lines") == 0, _over("n_dup_lines", "n_lines", 0.5)),
        "marks": vote(~_over("n_marks", "word_chars", 0.1), _over("n_marks", "word_chars", 0.2)),
        "capitals": vote(~_over("n_capitals", "word_chars", 0.15), _over("n_capitals", "word_chars", 0.4)),
        "word_length": vote(_over("word_chars", "n_words", 3.5) & ~_over("word_chars", "n_words", 8),
                            ~_over("word_chars", "n_words", 2.5) | _over("word_chars", "n_words", 12)),
        "sentences": vote(_over("n_ended_lines", "n_lines", 0.7), ~_over("n_ended_lines", "n_lines", 0.3)),
    }


@dataclass(frozen=True)
class Reliability:
    """What the votes of each rule are worth.

    ``good_share`` is the share of good rows; ``chance[rule][vote]`` holds how
    often good and bad rows get that vote.
    """

    good_share: float
    chance: dict[str, dict[int, tuple[float, float]]]

    def weight(self, rule: str, vote: int) -> float:
        """What a vote adds to the log-odds of good.

        It never counts against its own meaning; abstaining tells as much as it
        is commoner among good or bad rows.
        """
        good, bad = self.chance[rule][vote]
        weight = math.log(good / bad)
        return max(weight, 0.0) if vote == 1 else min(weight, 0.0) if vote == -1 else weight

    def base(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def quality(self) -> Column:
        """Probability that a row is good, given the votes of independent rules."""
        odds = F.lit(self.base())
        for rule in self.chance:
            odds = odds + (F.when(F.col(rule) == 1, self.weight(rule, 1))
                           .when(F.col(rule) == -1, self.weight(rule, -1)).otherwise(self.weight(rule, 0)))
        return 1 / (1 + F.exp(-odds))


#: Where estimation starts: good rows are rarely called bad, bad ones often.
FIRST_GUESS = {1: (0.75, 0.4), -1: (0.05, 0.4), 0: (0.2, 0.2)}


def rule_reliability(votes: DataFrame, rules: list[str], rounds: int = 100, tolerance: float = 1e-6) -> Reliability:
    """How reliable each rule is, estimated from the votes on all rows.

    One aggregation counts the rows by their pattern of votes: at most 3 to
    the number of rules, whatever the input.  Expectation-maximisation needs
    no more than those counts.
    """
    patterns = [(tuple(row[r] for r in rules), row["rows"])
                for row in votes.groupBy(*rules).agg(F.count("*").alias("rows")).collect()]
    total = sum(rows for _, rows in patterns)
    found = Reliability(0.8, dict.fromkeys(rules, FIRST_GUESS))
    for _ in range(rounds if total else 0):
        sums = {r: {v: [1.0, 1.0] for v in FIRST_GUESS} for r in rules}
        for pattern, rows in patterns:
            odds = found.base() + sum(found.weight(r, v) for r, v in zip(rules, pattern))
            good = rows / (1 + math.exp(-odds))
            for r, v in zip(rules, pattern):
                sums[r][v][0] += good
                sums[r][v][1] += rows - good
        n_good, n_bad = (sum(sums[rules[0]][v][side] for v in FIRST_GUESS) for side in (0, 1))
        last, found = found, Reliability(n_good / (n_good + n_bad), {
            r: {v: (good / n_good, bad / n_bad) for v, (good, bad) in sums[r].items()} for r in rules})
        if abs(found.good_share - last.good_share) < tolerance:
            break
    return found


def scored(votes: DataFrame, rules: list[str]) -> DataFrame:
    """Add ``quality``, the probability that a row is good given its votes.

    """
    return votes.withColumn("quality", rule_reliability(votes, rules).quality())


def document_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_words: int = 50, max_repeat_share: float = 0.5, min_quality: float = 0.5) -> DataFrame:
    """Measures, votes and verdict for every document.

    ``base_failed`` marks texts that are too short or mostly repetition;
    ``kept`` the others whose ``quality`` is at least ``min_quality``.  Null
    and empty texts have no words and fail.
    """
    rules = text_votes()
    measured = text_measures(docs, id_col, text_col)
    votes = staged(measured.select("*", *[v.alias(r) for r, v in rules.items()]), "quality")
    failed = (F.col("n_words") < min_words) | _over("n_repeat_words", "n_words", max_repeat_share)
    return scored(votes, list(rules)).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.col("quality") >= min_quality))
