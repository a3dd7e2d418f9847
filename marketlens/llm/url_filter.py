"""Allow or block pages by their URL: written rules first, gradient-boosted trees for the rest.

The URLs that the rules decide are the labelled ones. Trees fitted to their
lexical features (length, depth, digits, entropy, parameters, and how often
their host's suffix was blocked) decide the URLs that no rule covers.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import read_table, stored, written

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TRAINING_URLS = 20_000
TREES, TREE_DEPTH = 10, 4
FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "host_labels", "suffix_urls", "suffix_blocked"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for NULL and where ``://`` is missing."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the host, or a domain above it, and the start of the path; else NULL."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(F.endswith(F.concat(F.lit("."), host), F.lit("." + domain)) & F.startswith(path, F.lit(slash + start)), F.lit(rule)))
    return F.coalesce(*fits)


def suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features that need only ``url``, ``host`` and ``path``; those of a NULL url are 0."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    share = lambda character: F.regexp_count(url, F.concat(F.lit("\\Q"), character, F.lit("\\E"))) / size
    return urls.withColumns(
        {
            "length": size.cast("double"),
            "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "digit_share": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), size), F.lit(0.0)),
            "entropy": F.aggregate(
                F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""), F.lit(0.0), lambda sum, c: sum - share(c) * F.log2(share(c))
            ),
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
            "host_labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
            "suffix": suffix(F.col("host")),
        }
    )


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, training_urls: int = TRAINING_URLS) -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits; NULL if none does) and
    ``verdict``: the rule's, else that of trees fitted to up to ``training_urls`` of the URLs that rules
    decide, chosen by a hash of the URL. The suffix statistics count all URLs that rules decide, but for a
    training URL itself. Where rules decide no URL, or all alike, the trees' place is taken by that verdict,
    or by ``allow``. Repeated rows are judged alike, URLs of any length as a whole; an empty table gives an empty
    result. Other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    labelled = urls.where("rule IS NOT NULL").withColumn("blocked", (verdicts[F.col("rule")] == "block").cast("double"))
    suffixes = written(labelled.groupBy(suffix(F.col("host")).alias("known_suffix")).agg(F.count("*").alias("n"), F.sum("blocked").alias("n_blocked")))
    kinds = [row.blocked for row in labelled.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        model_verdict = F.lit("block" if kinds == [1.0] else "allow")
        return urls.select("page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], model_verdict).alias("verdict"))

    def with_suffixes(rows: DataFrame, own: int, own_blocked: Column) -> DataFrame:
        """Adds what is known of the suffix without the row itself."""
        n, n_blocked = F.coalesce("n", F.lit(0)) - own, F.coalesce("n_blocked", F.lit(0)) - own_blocked
        counted = rows.join(suffixes, F.col("suffix") == F.col("known_suffix"), "left")
        return counted.withColumns({"suffix_urls": F.log1p(n), "suffix_blocked": (n_blocked + 1) / (n + 2)})

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=TREE_DEPTH, seed=1, predictionCol="prediction")
    sample = lexical_features(labelled.orderBy(F.xxhash64("url"), "url").limit(training_urls))
    model = trees.fit(assembler.transform(stored(with_suffixes(sample, 1, F.col("blocked")))))
    judged = model.transform(assembler.transform(with_suffixes(lexical_features(urls), 0, F.lit(0))))
    by_trees = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], by_trees).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, judged by its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"))
