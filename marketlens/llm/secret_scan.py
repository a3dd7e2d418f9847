"""Find credentials in texts and tell live ones from examples by who holds them.

A credential that many owners hold, or one owner in many repositories, is a
documentation example or a shared snippet; others look live. The scan takes candidates
from every text, counts for each candidate the distinct owners and the
distinct repositories that hold it, and judges all its occurrences by that.

Assignments, access keys and long hexadecimal runs are always reported, with
the judgement beside them. Free-standing tokens of mixed letters and digits
are too common to report by their looks: they count only while they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.text import read_table, stored

# Kind: pattern, group that holds the secret, its least length, whether it is reported whoever holds it.
KINDS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6, True),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, True),
    "hex": (r"[0-9a-f]{24,}", 0, 24, True),
    "token": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])[A-Za-z0-9_-]{24,}", 0, 24, False),
}
MAX_OWNERS = 2
MAX_REPOSITORIES = 50


def matches(text: Column, kind: str) -> Column:
    """The matches of one kind in order: the characters since the match before, its own, and the secret's hash.

    A secret that is too short has a NULL hash; it still counts for the distances.
    """
    pattern, group, least, _ = KINDS[kind]
    whole, secret = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.transform(
        F.arrays_zip(whole.alias("whole"), secret.alias("secret"), gaps.alias("gap")),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("number"),
            m["gap"].alias("gap"),
            F.length(m["whole"]).alias("size"),
            F.when(F.length(m["secret"]) >= least, F.xxhash64(m["secret"])).alias("secret"),
        ),
    )
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["size"].isNotNull()))


def scan_secrets(documents: DataFrame, owner: str = "source", max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """The secrets of every row of ``documents`` (``doc_id``, ``text`` and the ``owner`` column).

    Each distinct text of an owner counts as one of its repositories. Returns ``doc_id`` and ``spans``,
    an array in order of position and kind: ``start`` and ``end`` (code points, end exclusive),
    ``rank`` and ``kind``, ``owners`` and ``repositories`` that hold the secret, and ``live`` (at most
    ``max_owners`` hold it, in at most ``max_repositories``). NULL and empty texts have no spans; a NULL owner is an owner of its own;
    repeated rows are scanned alike; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:string,number:int,gap:int,size:int,secret:bigint>>")
    scanned = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.col(owner).alias("owner"),
            F.xxhash64("text").alias("content"),
            F.concat(*[F.coalesce(matches(text, kind), none) for kind in KINDS]).alias("matches"),
        )
    )
    before = Window.partitionBy("row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (
        scanned.select("row", "owner", "content", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
        .where("secret IS NOT NULL")
    )
    holders = (
        spans.select("secret", "owner", "content").distinct()
        .groupBy("secret", "owner").agg(F.count("*").alias("texts"))
        .groupBy(F.col("secret").alias("held")).agg(F.count("*").alias("owners"), F.sum("texts").alias("repositories"))
    )
    live = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    always = [kind for kind, rule in KINDS.items() if rule[3]]
    span = F.struct(
        (F.col("end") - F.col("size")).alias("start"),
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("rank"),
        "end",
        "kind",
        "owners",
        "repositories",
        live.alias("live"),
    )
    judged = (
        spans.join(holders, F.col("secret") == F.col("held"))
        .where(F.col("kind").isin(always) | live)
        .groupBy(F.col("row").alias("judged"))
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    empty = F.array().cast(judged.schema["spans"].dataType)
    return scanned.join(judged, F.col("row") == F.col("judged"), "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document, and how many of them look live."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    always = [kind for kind, rule in KINDS.items() if rule[3]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: lambda span: span["kind"] == kind
    return found.select(
        "doc_id",
        *[count(of_kind(kind)).alias(f"n_{kind}") for kind in always],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(always))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
    )
