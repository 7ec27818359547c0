"""URL filter: host and path rules, and a logistic regression for the URLs that no rule covers.

The model sees hashed character n-grams of host and path.  It is trained on a
small table of labelled URLs, by default a bounded sample of those that a rule
decides, so that it carries the rules' judgement over to similar addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)^[^?#]*", 0)
    host = F.substring_index(rest, "/", 1)
    return pages.withColumn("host", F.translate(host, UPPER, LOWER)).withColumn(
        "path", F.substring(rest, F.length(host) + 1, F.length(rest))
    )


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits a row's host and path, or null.

    A rule such as ``example.net/en/`` fits its host and all subdomains when
    the path starts with the rule's path.
    """

    def fits(rule: str) -> Column:
        host, _, path = rule.partition("/")
        same = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return same & F.col("path").startswith(f"/{path}")

    longest = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest], F.lit(None).cast("string"))


def ngrams(text: Column, mark: str, sizes: tuple[int, ...]) -> Column:
    """Character n-grams of a text with start and end marks, each prefixed by ``mark``."""
    signs = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")

    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(signs) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.array_join(F.slice(signs, i, size), "")))

    return F.concat(*[of(size) for size in sizes])


def features(pages: DataFrame, buckets: int) -> DataFrame:
    """Add ``features``: hashed counts of the 2- to 4-grams of the host and the 2- and 3-grams of the path."""
    grams = F.concat(ngrams(F.col("host"), "h", (2, 3, 4)), ngrams(F.col("path"), "p", (2, 3)))
    hashing = HashingTF(numFeatures=buckets, inputCol="grams", outputCol="features")
    return hashing.transform(pages.withColumn("grams", grams)).drop("grams")


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    labelled: DataFrame | None = None,
    sample: int = 20_000,
    buckets: int = 1 << 16,
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``rules`` maps each rule to ``allow`` or ``block``; the longest that fits
    decides.  Other URLs get the verdict of the model, whose ``score`` is the
    probability of ``block``.  ``labelled`` (``url``, ``verdict``) holds the
    training URLs, of which at most ``sample`` are used, chosen by hash;
    without it they are the pages that a rule decides.  If all training URLs
    have the same verdict, or there are none, every URL without a rule gets
    that verdict or ``allow``.
    """
    known = reduce(lambda found, rule: found.when(F.col("rule") == rule, F.lit(rules[rule])), rules, F)
    parts = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", matching_rule(rules))
    parts = parts.withColumn("known", known if rules else F.lit(None).cast("string"))
    if labelled is None:
        examples = parts.where("known is not null").select("host", "path", F.col("known").alias("verdict"))
    else:
        examples = with_host_and_path(labelled.select("url", "verdict").where("verdict is not null"))
    examples = examples.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(sample)
    examples = examples.withColumn("label", (F.col("verdict") == BLOCK).cast("double")).persist()
    classes = [row.label for row in examples.select("label").distinct().collect()]
    if len(classes) == 2:
        model = LogisticRegression(regParam=1e-3, maxIter=30).fit(features(examples, buckets).select("features", "label"))
        scored = model.transform(features(parts, buckets))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    else:
        scored = parts.withColumn("score", F.lit(classes[0] if classes else 0.0))
    examples.unpersist()
    verdict = F.coalesce("known", F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW))
    return scored.select("page_id", "host", "path", "rule", "score", verdict.alias("verdict"))
