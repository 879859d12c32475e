"""Secret scans that tell live credentials from copied examples by who owns them.

A key in a tutorial is pasted by hundreds of authors; a live key stays with its owner. So every candidate is hashed and
its hash counted over the whole corpus, by distinct owner and by distinct repository. Candidates that several owners share are
examples, all others look live. Positions are found with built-in functions alone: splitting a text at the matches of a
pattern gives the gaps between them, and the lengths of gaps and matches add up to offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import read_table, saved, text_key

#: Kind: (pattern, group that holds the secret, least length of that group, pattern that every text with a match has).
KINDS: dict[str, tuple[str, int, int, str]] = {
    "assign": (
        "((?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?)([A-Za-z0-9+/_.=-]+)",
        2,
        8,
        "(?i:word|passwd|secret|token|key)[\"']?\\x20*[:=]",
    ),
    "access": ("()(AKIA[A-Z0-9]+)", 2, 16, "AKIA[A-Z0-9]{12}"),
    "hex": ("()([0-9a-f]{32,})", 2, 32, "[0-9a-f]{32}"),
    # Keys that their issuers mark with a prefix, and private key blocks.
    "issued": (
        "()((?:gh[pousr]_|github_pat_|xox[abprs]-|sk_live_|AIza|eyJ)[A-Za-z0-9_.-]{16,}"
        "|-----BEGIN [A-Z ]*PRIVATE KEY-----)",
        2,
        20,
        "gh[pousr]_|github_pat_|xox[abprs]-|sk_live_|AIza|eyJ|PRIVATE KEY-",
    ),
}

_SPAN = "array<struct<start:int,kind_no:int,end:int,secret:bigint,value_start:int>>"


def _spans(text: Column, kind_no: int) -> Column:
    """Matches of one kind: leftmost, not overlapping, short ones dropped; offsets in code points."""
    pattern, _, least, hint = list(KINDS.values())[kind_no]

    def located(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

        def step(state: Column, part: Column) -> Column:
            begin = state["at"] + part["gap"]
            end = begin + F.length(part["lead"]) + F.length(part["value"])
            span = F.struct(
                begin.alias("start"),
                F.lit(kind_no).alias("kind_no"),
                end.alias("end"),
                F.xxhash64(part["value"]).alias("secret"),
                (begin + F.length(part["lead"])).alias("value_start"),
            )
            long_enough = F.length(part["value"]) >= least
            spans = F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), spans.cast(_SPAN).alias("spans"))

        return F.aggregate(parts, start, step)["spans"]

    found = F.transform(
        F.arrays_zip(
            F.split(text, pattern, -1).alias("gap"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("lead"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias("value"),
        ),
        lambda p: F.struct(F.length(p["gap"]).alias("gap"), p["lead"].alias("lead"), p["value"].alias("value")),
    )
    # The last gap has no match after it.
    matched = F.filter(found, lambda p: p["value"].isNotNull())
    return F.when(text.rlike(hint), located(matched)).otherwise(F.array().cast(_SPAN))


def find_candidates(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """One row per document with its text's key, ``owner``, ``repository`` and ``spans``, ordered by start and kind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    every = F.concat(*[_spans(text, k) for k in range(len(KINDS))])
    return docs.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        owner.alias("owner"),
        repository.alias("repository"),
        F.sort_array(every).alias("spans"),
    )


def secret_ownership(candidates: DataFrame, min_owners: int = 3) -> DataFrame:
    """Per secret: distinct ``owners`` and ``repositories``, and ``shared`` if at least ``min_owners`` have it.

    Rows are first reduced to one per secret, owner and repository, so a key that a third of the corpus quotes is counted
    in parts.
    """
    holders = candidates.select("owner", "repository", F.explode("spans.secret").alias("secret")).distinct()
    by_owner = holders.groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("secret").agg(
        F.count(F.lit(1)).alias("owners"),
        F.sum("repositories").alias("repositories"),
        (F.count(F.lit(1)) >= min_owners).alias("shared"),
    )


def scan_secrets(docs: DataFrame, owner: Column, repository: Column, min_owners: int = 3) -> DataFrame:
    """Every document with its secrets: ``doc_id``, ``spans`` and ``live``, the secrets in it that look live.

    Null and empty texts have no spans. Repeated rows are scanned each and give equal rows. A null owner or repository
    counts as one owner or repository.
    """
    candidates = saved(
        find_candidates(docs, owner, repository).withColumn("row", F.monotonically_increasing_id()), "secret-candidates"
    )
    live = secret_ownership(candidates, min_owners).where(~F.col("shared")).select("secret")
    per_row = (
        candidates.select("row", F.explode(F.array_distinct("spans.secret")).alias("secret"))
        .join(live, "secret")
        .groupBy("row")
        .agg(F.collect_set("secret").alias("live"))
    )
    found = candidates.where(F.size("spans") > 0).join(per_row, "row", "left")
    none = candidates.where(F.size("spans") == 0).withColumn("live", F.lit(None).cast("array<bigint>"))
    return found.unionByName(none).select(
        "doc_id", "spans", F.coalesce("live", F.array().cast("array<bigint>")).alias("live")
    )


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span's secret replaced by ``mark``; overlapping spans become one mark."""

    def step(state: Column, span: Column) -> Column:
        fresh = span["value_start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["value_start"] - state["at"])
        out = F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(F.array_sort(spans, _by_value), start, step, end)


def _by_value(a: Column, b: Column) -> Column:
    return a["value_start"] - b["value_start"]


def with_secrets_masked(docs: DataFrame, owner: Column, repository: Column, min_owners: int = 3) -> DataFrame:
    """``docs`` with the secrets that look live masked in ``text``, and ``n_chars``, if there is one, set to the new length.

    Examples that many owners share stay readable. Texts without live secrets, null ones included, are unchanged.
    """
    found = saved(find_candidates(docs, owner, repository).where(F.size("spans") > 0), "secret-candidates")
    live = secret_ownership(found, min_owners).where(~F.col("shared")).select("secret")
    spans = found.select("text_key", F.explode("spans").alias("span")).distinct()
    spans = spans.join(live, F.col("span.secret") == F.col("secret"))
    marked = saved(spans.groupBy("text_key").agg(F.collect_list("span").alias("live_spans")), "secret-spans")
    joined = docs.join(marked, text_key(docs["text"]) == marked["text_key"], "left")
    live_spans = marked["live_spans"]
    text = F.when(live_spans.isNull(), docs["text"]).otherwise(redacted(docs["text"], live_spans))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(live_spans.isNull(), docs["n_chars"]).otherwise(F.length(text).cast("long"))
    return joined.select(*[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, with a digest of the spans that need no knowledge of other documents.

    The owner of a document is its source, and each document counts as a repository of its own.
    """
    docs = read_table(spark, folder, "documents")
    found = scan_secrets(docs, owner=F.col("source"), repository=F.col("doc_id"))
    names = F.array(*[F.lit(k) for k in KINDS])
    name = lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, name), ",")
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind_no"] == k)).cast("long")
    return found.select(
        "doc_id",
        of_kind(0).alias("n_assign"),
        of_kind(1).alias("n_access"),
        of_kind(2).alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind_no"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
    )
