"""URL filtering with a rule list and mined token combinations.

A URL that a listed rule fits takes that rule's verdict.  Those URLs are also
the labels from which FP-growth mines combinations of URL tokens that mostly
lead to blocking; they judge the URLs that no rule fits.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turbofleet.llm.spread import kept

BLOCK, ALLOW = "block", "allow"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL: the host from the first ``://`` on, A-Z lower-cased; both empty without one."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else null."""
    tests = []
    for rule in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        tests.append(F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule: string, verdict: string>")


def url_tokens(host: Column, path: Column) -> Column:
    """The different host labels (``.com``) and path segments (``/en``) of a URL."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("/"), x))
    return F.filter(F.array_distinct(F.concat(labels, segments)), lambda x: F.length(x) > 1)


def joined_tokens(labelled: DataFrame, min_rows: float) -> dict[str, frozenset[str]]:
    """The sets of tokens that always occur together, in ``min_rows`` rows or more, each under its first token.

    One token of a set is enough for mining.  With every further one there
    would be twice as many combinations; a long URL that is often repeated
    would have millions.  Two tokens are in the same rows if the hashes of these add up
    to the same sums; the sums' parts are short enough never to overflow.
    """
    row = F.xxhash64("tokens")
    parts = [F.shiftrightunsigned(row, at).bitwiseAND(0xFFFFF).alias(f"part{at}") for at in (0, 20, 40)]
    held = labelled.select(F.explode("tokens").alias("token"), *parts).groupBy("token")
    sums = held.agg(F.count("*").alias("n"), *(F.sum(f"part{at}").alias(f"part{at}") for at in (0, 20, 40))).where(F.col("n") >= min_rows)
    sets = sums.groupBy("n", "part0", "part20", "part40").agg(F.collect_list("token").alias("tokens")).collect()
    return {min(s.tokens): frozenset(s.tokens) for s in sets}


def mine_blocking_tokens(labelled: DataFrame, min_support: float, min_confidence: float) -> list[list[frozenset[str]]]:
    """Token combinations of ``labelled`` (tokens, verdict) that lead to blocking.

    Each place of a combination lists tokens of which any will do, as they
    always occur together in ``labelled``.

    A combination needs ``min_support`` of all rows, together with the block
    label, and must be right in ``min_confidence`` of the rows that hold it.
    One that contains another is left out as it says no more.  The support
    bounds how many there are: they don't grow with the table.
    """
    joined = joined_tokens(labelled, min_support * labelled.count())
    tokens = F.filter("tokens", lambda x: x.isin(list(joined)))
    baskets = labelled.select(F.when(F.col("verdict") == BLOCK, F.concat(tokens, F.array(F.lit(BLOCK)))).otherwise(tokens).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rows = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCK))).select("antecedent").collect()
    found: list[frozenset[str]] = []
    for tokens in sorted((frozenset(r.antecedent) for r in rows), key=len):
        if not any(smaller <= tokens for smaller in found):
            found.append(tokens)
    return [[joined[t] for t in tokens] for tokens in found]


def holds_any(tokens: Column, combinations: list[list[frozenset[str]]]) -> Column:
    """Whether a row's tokens fill all places of one of the combinations, found by an inverted index over these."""
    index: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for i, places in enumerate(combinations):
        for j, alternatives in enumerate(places):
            for token in alternatives:
                index[token].append((i, j))
    sizes = [len(c) for c in combinations]

    @F.arrow_udf("boolean")
    def match(column: pa.Array) -> pa.Array:
        out = []
        for row in column.to_pylist():
            filled = Counter(i for i, _ in {place for t in row or () for place in index.get(t, ())})
            out.append(any(n == sizes[i] for i, n in filled.items()))
        return pa.array(out, pa.bool_())

    return match(tokens)


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """One row per page: (id, host, path, rule, verdict).

    ``rule`` is null where no listed rule fits; then the mined combinations
    decide, and a URL with none of them is allowed.  A combination must lead to
    blocking in ``min_confidence`` of all pages that hold it, where pages without
    a rule count as not blocked.  A null URL or one without
    ``://`` has an empty host and path and is allowed.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    parts = kept(parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    # A page without a rule isn't known to be bad: else all of a domain would be blocked where no rule allows a part of it.
    labelled = parts.select("tokens", F.coalesce("fit.verdict", F.lit(ALLOW)).alias("verdict"))
    combinations = [] if labelled.isEmpty() else mine_blocking_tokens(labelled, min_support, min_confidence)
    mined = F.when(holds_any(F.col("tokens"), combinations), BLOCK).otherwise(ALLOW)
    return parts.select(F.col("_id").alias(id_col), "host", "path", "fit.rule", F.coalesce("fit.verdict", mined).alias("verdict"))
