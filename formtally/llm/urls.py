"""Deciding which web addresses to crawl or keep: rules first, a learned judge for the rest.

A rule names a host and the start of a path, and blocks or allows that part of
the web, subdomains included.  The addresses that rules settle are labelled
examples, and gradient-boosted trees learn from them to judge the addresses
that no rule covers.  Those count as weak examples of what is allowed, since nobody
blocked them; so a rule for one path does not condemn all that resembles it by
its suffix alone.  The trees see lexical features only: length, path depth, share
of digits, character entropy, number of parameters, and how many other addresses
under the same host suffix are seen and blocked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formtally.llm.samples import drawn
from formtally.session import materialize

#: Most labelled addresses the trees are fitted on, drawn evenly by hash.
FIT_ROWS = 20_000
#: What an address without a rule weighs as an example, next to one with a rule.
UNRULED_WEIGHT = 0.25
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_seen", "suffix_blocked"]


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty if there is none."""
    found = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(found, _CAPITALS, _SMALL)


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, or null.

    ``rules`` maps ``host/start-of-path`` to ``block`` or ``allow``.  A rule fits
    its host and every subdomain of it.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        under = (F.col("host") == name) | F.col("host").endswith("." + name)
        fits.append(F.when(under & F.col("path").startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge(pages: DataFrame, rules: Mapping[str, str], fit_rows: int = FIT_ROWS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` per row of ``pages`` (``page_id``, ``url``).

    ``verdict`` is the rule's, else what the trees say.  They are fitted on at
    most ``fit_rows`` addresses that rules settle and as many others; without examples of both
    verdicts, every other address gets the only verdict seen, or ``allow`` if
    there is none.  A null url, or one without ``://``, has an empty host and
    path and is judged like any other.
    """
    verdict_of = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    parts = (pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
             .select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
             .withColumn("rule", longest_rule(rules))
             .withColumn("ruled", F.element_at(verdict_of, F.col("rule")))
             .withColumn("suffix", F.substring_index("host", ".", -1)))
    parts = materialize(parts, "urls")
    blocked = F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)
    # Each half of the addresses gets the figures of the other half: with its own verdict in them,
    # or with it taken out, they would give away what the trees are to find.
    half = F.pmod(F.xxhash64("url", "page_id"), F.lit(2))
    suffixes = materialize(parts.groupBy("suffix", (1 - half).alias("half")).agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_seen"),
        ((F.sum(blocked) + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked")), "suffixes")
    known = (_described(parts).withColumn("half", half).join(suffixes, ["suffix", "half"], "left")
             .fillna({"suffix_seen": 0.0, "suffix_blocked": 0.5}))
    described = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(known)
    chosen = drawn(parts.select("page_id", "url", F.col("ruled").isNotNull().alias("settled")).distinct(), fit_rows,
                   "url", "page_id", of="settled")
    examples = materialize(described.join(chosen, ["page_id", "url"], "left_semi").select(
        "features", blocked.alias("label"), F.when(F.col("ruled").isNull(), UNRULED_WEIGHT).otherwise(1.0).alias("weight"),
        "ruled"), "examples")
    seen = [r["label"] for r in examples.where(F.col("ruled").isNotNull()).select("label").distinct().collect()]
    if len(seen) == 2:
        trees = GBTClassifier(maxIter=20, maxDepth=4, seed=11, weightCol="weight").fit(examples)
        learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
        described = trees.transform(described)
    else:
        learned = F.lit("block" if seen == [1.0] else "allow")
    return described.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))


def _described(parts: DataFrame) -> DataFrame:
    """Adds the lexical features of ``url``."""
    size = F.greatest(F.length("url"), F.lit(1))
    # Character entropy: each distinct character's share of the address.
    share = lambda c: (F.length("url") - F.length(F.replace(F.col("url"), c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split("url", "")), F.lit(0.0),
                          lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return (parts.withColumn("length", F.length("url").cast("double"))
            .withColumn("depth", F.regexp_count("path", F.lit("/")).cast("double"))
            .withColumn("digits", F.regexp_count("url", F.lit("[0-9]")) / size)
            .withColumn("entropy", F.coalesce(entropy, F.lit(0.0)))
            .withColumn("parameters", F.regexp_count("url", F.lit("[?&][^=&#]+=")).cast("double")))
