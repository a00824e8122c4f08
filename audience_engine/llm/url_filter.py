"""URL filters: given host rules, and association rules mined from what they decide.

A given rule names a host and the beginning of a path; it fits the host and its
subdomains, and the longest fitting rule decides. Urls that no rule fits are judged by
what the decided ones have in common: FP-growth finds combinations of URL
tokens that go with one verdict, rules of enough support and confidence stay, and an
inverted index from tokens to rules finds those that a url fulfils. The most confident
one decides; without any, the url is allowed.

A null url, or one without ``://``, has an empty host and path, no tokens, and is
allowed. Repeated urls get the same verdict; extra columns have no influence. Without
decided urls nothing is mined.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# (verdict, host, beginning of the path)
HostRule = tuple[str, str, str]
# (tokens, verdict, confidence)
MinedRule = tuple[frozenset[str], str, float]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a url; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, ADDRESS, 2)


def longest_rule(rules: Sequence[HostRule]) -> Column:
    """Struct of rule and verdict of the longest rule that fits columns host and path, or null."""
    chain = None
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        chain = F.when(fits, found) if chain is None else chain.when(fits, found)
    return chain if chain is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def tokens(host: str, path: str) -> list[str]:
    """What can be mined of a url: the domain endings of its host, the words of its first
    label and its path. Numbers count as one token, since they tell pages apart, not kinds."""
    if not host:
        return []
    labels = host.split(".")
    found = {"host:" + ".".join(labels[k:]) for k in range(len(labels))}
    found |= {"word:" + w for label in labels for w in label.split("-") if "-" in label}
    found |= {"path:" + re.sub(r"\d+", "0", part.lower()) for part in path.split("/") if part}
    return sorted(found)


def url_tokens(host: Column, path: Column) -> Column:
    @F.pandas_udf("array<string>")
    def split(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([tokens(h, p) for h, p in zip(hosts, paths)], dtype=object)

    return split(host, path)


def grow(found: tuple[int, ...], baskets: Counter, least: int, least_confidence: float
         ) -> Iterator[tuple[tuple[int, ...], str, int, float]]:
    """Rules (tokens, verdict, urls, confidence) of ``found`` and more tokens, from the urls that
    have all of ``found``, counted by their more frequent tokens and verdict.

    A token that all these urls have adds nothing to a rule, and nothing adds to a rule without
    exceptions. Leaving out both keeps long urls with the same parts from giving every combination.
    """
    verdicts: Counter = Counter()
    sizes: Counter = Counter()
    for (others, verdict), n in baskets.items():
        verdicts[verdict] += n
        for token in others:
            sizes[token] += n
    total = sum(verdicts.values())
    if max(verdicts.values()) < least:
        return
    for verdict, n in verdicts.items():
        if n >= least and n / total >= least_confidence:
            yield found, verdict, n, n / total
    if len(verdicts) == 1:
        return
    for token, size in sizes.items():
        if least <= size < total:
            having: Counter = Counter()
            for (others, verdict), n in baskets.items():
                if token in others:
                    having[others[:others.index(token)], verdict] += n
            yield from grow((*found, token), having, least, least_confidence)


def without_longer(rules: list[MinedRule]) -> list[MinedRule]:
    """Rules, best first, without those that contain a better one: they never decide."""
    kept: list[MinedRule] = []
    by_token: dict[str, list[frozenset[str]]] = defaultdict(list)
    for rule in rules:
        if not any(shorter <= rule[0] for token in rule[0] for shorter in by_token.get(token, ())):
            kept.append(rule)
            by_token[min(rule[0])].append(rule[0])
    return kept


def mine_rules(decided: DataFrame, least_support: float = 0.005, least_confidence: float = 0.9) -> list[MinedRule]:
    """Rules (tokens, verdict, confidence) from rows of (tokens, verdict), best first.

    Of rules with equal confidence the shorter one comes first. Each frequent token is a
    task's start: it gets the more frequent tokens of its urls, and grows rules from them.
    """
    baskets = decided.groupBy("tokens", "verdict").agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        least = max(1, math.ceil(least_support * (baskets.agg(F.sum("n")).first()[0] or 0)))
        frequent = [r["token"] for r in baskets.select(F.explode("tokens").alias("token"), "n").groupBy("token")
                    .agg(F.sum("n").alias("n")).filter(F.col("n") >= least).orderBy(F.desc("n"), "token").collect()]
        place = {token: k for k, token in enumerate(frequent)}

        def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for found, verdict, n in zip(batch["tokens"], batch["verdict"], batch["n"]):
                    known = sorted(place[t] for t in found if t in place)
                    rows += [(token, known[:k], verdict, n) for k, token in enumerate(known)]
                yield pd.DataFrame(rows, columns=["token", "others", "verdict", "n"])

        def grown(urls: pd.DataFrame) -> pd.DataFrame:
            counted = Counter({(tuple(o), v): n for o, v, n in zip(urls["others"], urls["verdict"], urls["n"])})
            rules = grow((int(urls["token"].iloc[0]),), counted, least, least_confidence)
            return pd.DataFrame([(list(t), v, n, c) for t, v, n, c in rules], columns=["tokens", "verdict", "n", "confidence"])

        found = (baskets.mapInPandas(starts, "token int, others array<int>, verdict string, n long")
                 .groupBy("token", "others", "verdict").agg(F.sum("n").alias("n"))
                 .groupBy("token").applyInPandas(grown, "tokens array<int>, verdict string, n long, confidence double")
                 .collect())
    finally:
        baskets.unpersist()
    rules = [(sorted(frequent[t] for t in r["tokens"]), r["verdict"], r["n"], r["confidence"]) for r in found]
    rules.sort(key=lambda r: (-r[3], len(r[0]), -r[2], r[0]))
    return without_longer([(frozenset(needed), verdict, confidence) for needed, verdict, _, confidence in rules])


class RuleIndex:
    """Mined rules by one of their tokens each, so that a url meets few of them."""

    def __init__(self, rules: list[MinedRule]):
        self.rules = rules
        common: dict[str, int] = defaultdict(int)
        for needed, _, _ in rules:
            for token in needed:
                common[token] += 1
        self.by_token: dict[str, list[int]] = defaultdict(list)
        for k, (needed, _, _) in enumerate(rules):
            self.by_token[min(needed, key=lambda t: (common[t], t))].append(k)

    def verdict(self, found: Sequence[str]) -> str | None:
        """The verdict of the first rule whose tokens are all there."""
        have = set(found)
        fulfilled = [k for token in have for k in self.by_token.get(token, ()) if self.rules[k][0] <= have]
        return self.rules[min(fulfilled)][1] if fulfilled else None


def judge_urls(pages: DataFrame, rules: Sequence[HostRule]) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of (page_id, url)."""
    host, path = host_and_path(F.col("url"))
    split = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("given", longest_rule(rules)).withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    index = RuleIndex(mine_rules(split.filter("given is not null").select("tokens", "given.verdict")))

    @F.pandas_udf("string")
    def mined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for found in batches:
            yield pd.Series([index.verdict(t) for t in found], dtype=object)

    return split.select("page_id", "host", "path", F.col("given.rule").alias("rule"),
                        F.coalesce("given.verdict", mined("tokens"), F.lit("allow")).alias("verdict"))
