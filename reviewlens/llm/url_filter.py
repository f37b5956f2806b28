"""Decide on web addresses by a curated rule list and by mined token rules.

Curated rules name a host (with its subdomains) and the start of a path; the
longest that fits decides.  All other addresses are judged by association
rules: frequent combinations of address tokens that go with a blocking label
in labelled examples.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged

ALLOW, BLOCK = "allow", "block"
#: Item that stands for the label among the tokens; no token holds a blank.
BLOCKED_ITEM = "label is block"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``? #`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting of ``(verdict, host, path)`` as a struct ``rule, verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def address_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, marked by where they stand.

    Numbers in the path are left out: they name single pages.
    """
    words = lambda text, mark, left_out: F.transform(
        F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: ~w.rlike(left_out)),
        lambda w: F.concat(F.lit(mark), w))
    return F.array_distinct(F.concat(words(host, "host:", "^$"), words(path, "path:", r"^\p{N}*$")))


def token_items(token_sets: DataFrame) -> DataFrame:
    """``token, item`` for each token of ``tokens``: those found in just the same sets share one item.

    Such tokens can't be told apart by any rule, and as items of their own
    they would double the combinations with each further one.
    """
    places = lambda salt: F.bit_xor(F.xxhash64(F.array_sort("tokens"), F.lit(salt)))
    found = (token_sets.select(F.array_sort("tokens").alias("tokens")).distinct()
             .select("tokens", F.explode("tokens").alias("token"))
             .groupBy("token").agg(places(0).alias("a"), places(1).alias("b")))
    return found.select("token", F.min("token").over(Window.partitionBy("a", "b")).alias("item"))


def with_items(rows: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of ``rows`` with ``items``, what they stand for; unknown tokens stand for nothing."""
    return (rows.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(items, "token")
            .groupBy("tokens").agg(F.collect_set("item").alias("items")))


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_lift: float = 2.0,
               min_confidence: float = 0.6) -> DataFrame:
    """Rules ``antecedent, confidence`` for blocking, from ``tokens, blocked`` examples.

    FP-growth finds token combinations in at least ``min_support`` of the
    examples.  Kept are those that are blocked in at least ``min_confidence``
    and at least ``min_lift`` times as often as all examples, without those
    that only add tokens to another.  Examples without label teach nothing.
    """
    baskets = labelled.where("blocked is not null").select(
        F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED_ITEM))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return shortest_rules(model.associationRules.where(
        (F.get("consequent", F.lit(0)) == BLOCKED_ITEM) & (F.col("lift") >= min_lift)).select("antecedent", "confidence"))


def shortest_rules(rules: DataFrame) -> DataFrame:
    """``rules`` without those whose antecedent contains another's: they fit no further address.

    Goes by length, so that each step compares only with rules that stay.
    """
    rest, shortest = staged(rules, "url_rules"), []
    while (length := rest.agg(F.min(F.size("antecedent"))).first()[0]) is not None:
        shortest.append(rest.where(F.size("antecedent") == length))
        longer = rest.where(F.size("antecedent") > length)
        covered = blocked_tokens(longer.select(F.col("antecedent").alias("tokens")), shortest[-1])
        rest = staged(longer.join(covered, longer.antecedent == covered.tokens, "left_anti"), "url_rules")
    return reduce(DataFrame.unionByName, shortest, rest)


def blocked_tokens(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``tokens`` that hold all tokens of at least one rule.

    Rules are indexed under their last token in alphabetical order, so a set
    of tokens meets only rules that share that token.
    """
    index = rules.select(F.array_max("antecedent").alias("token"), "antecedent")
    posted = token_sets.select("tokens", F.explode("tokens").alias("token"))
    return (posted.join(index, "token").where(F.size(F.array_except("antecedent", "tokens")) == 0)
            .select("tokens").distinct())


def judged(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]],
           id_col: str = "page_id", url_col: str = "url", **mining) -> DataFrame:
    """``id, host, path, rule, verdict`` for each page.

    ``labelled`` has ``url, blocked``.  ``rule`` is the curated rule that
    decided; without one the mined rules decide, and what none of them fits
    is allowed.  Null addresses and such without ``://`` have no host or path
    and are allowed.  Addresses that differ only in numbers of the path are judged once.
    """
    tokens = F.array_sort(address_tokens(host_of(F.col("url")), path_of(F.col("url"))))
    examples = staged(labelled.where("blocked is not null").select(tokens.alias("tokens"), "blocked"), "url_examples")
    items = staged(token_items(examples), "url_items")
    known = staged(with_items(examples, items), "url_example_items")
    mined = staged(mine_rules(examples.join(known, "tokens", "left").select(
        F.coalesce("items", F.array().cast("array<string>")).alias("tokens"), "blocked"), **mining), "url_rules")
    parts = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    ruled = parts.select("*", curated_rule(F.col("host"), F.col("path"), rules).alias("curated"),
                         F.array_sort(address_tokens(F.col("host"), F.col("path"))).alias("tokens"))
    sets = with_items(ruled, items)
    fitting = blocked_tokens(sets.select(F.col("items").alias("tokens")).distinct(), mined).withColumnRenamed("tokens", "items")
    bad = staged(sets.join(fitting, "items").select("tokens", F.lit(True).alias("bad")), "blocked_addresses")
    return ruled.join(bad, "tokens", "left").select(
        "id", "host", "path", F.col("curated.rule").alias("rule"),
        F.coalesce("curated.verdict", F.when(F.col("bad"), BLOCK).otherwise(ALLOW)).alias("verdict"))
