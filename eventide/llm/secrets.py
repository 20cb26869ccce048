"""Credential scan weighed by corpus-wide ownership.

Patterns find candidate credentials in every text. Their values are then
counted over the whole corpus by distinct repositories and owners: a value
that many owners hold is a copied example, one that few owners hold looks
live. All steps are DataFrame functions; only hashes and positions are
shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import row_key, staged, table

#: Pattern, group that holds the secret value, least length of that value.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Long unnamed strings, kept when they look random and live. Links are taken
#: whole, from ``://`` or the end of a host on, so that no piece of one counts;
#: a link that names a user is searched, as that part often is a credential.
LINK = r"""(?:://(?=[^\s/?#@]*+@)|(?:://|\.[a-z]{2,6}+/)[^\s"'`<>()\[\]{}|,;\\]*+)"""
BARE = LINK + r"|[A-Za-z0-9+/_-]{24,}+={0,2}"
#: A file path: one of its folders is a plain word.
PATH = r"(?:^|/)[a-z]{3,}+/|/[a-z]{3,}+$"
#: What readable names are made of: UUIDs, words, numbers, words with a number.
READABLE = (r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
            r"|(?<![A-Za-z0-9])(?:[A-Za-z]++[0-9]*+|[0-9]++[A-Za-z]*+)(?![A-Za-z0-9])|[/_-]")
#: Places where random strings change between digits, capitals and small
#: letters; the capital of a word inside a name is none.
TURN = r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z](?![a-z]{2}))"
#: Characters that must be left without the readable ones, and how many may share a turn.
RANDOM_LENGTH, TURN_LENGTH = 20, 6
EXAMPLE_OWNERS = 5
SALTS = 16
#: Matches of a text that are gathered at a time.
BLOCK = 256

_SPAN = "array<struct<kind:string,start:int,end:int,value:bigint>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All leftmost non-overlapping matches with positions in code points.

    ``split`` returns the gaps between the matches, so the lengths of gaps
    and matches add up to the positions. Every step copies the spans found so
    far, so they are gathered in blocks, and a text may hold very many."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(found.alias("m"), values.alias("v"),
                         F.split(text, pattern, -1).alias("gap"))

    def state(at: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), out.alias("out"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["m"]), F.lit(0))
        one = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                               F.xxhash64(x["v"]).alias("value")))
        keep = F.length(x["v"]) >= least
        return state(end, F.when(keep, F.concat(acc["out"], one)).otherwise(acc["out"]))

    def add_block(acc: Column, block: Column) -> Column:
        return _bound(F.aggregate(block, state(acc["at"], F.array().cast(_SPAN)), step),
                      lambda done: state(done["at"], F.concat(acc["out"], F.array(done["out"]))))

    blocks = _bound(parts, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda i: F.slice(p, i, BLOCK)))
    spans = F.aggregate(blocks, state(F.lit(0), F.array().cast(f"array<{_SPAN}>")), add_block, lambda a: F.flatten(a["out"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def looks_random(string: Column) -> Column:
    """Whether a match of ``BARE`` looks like a generated key, not like a link,
    path, slug, UUID or other name."""
    rest = F.regexp_replace(string, READABLE, "")
    return (string.rlike("^[A-Za-z0-9+/_-]") & ~string.rlike(PATH) & (F.length(rest) >= RANDOM_LENGTH)
            & (F.regexp_count(rest, F.lit(TURN)) * TURN_LENGTH >= F.length(rest)))


def find_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Per row: ``base`` spans of the named kinds and random-looking ``bare``
    spans that overlap none of them. A null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", *row_key(), F.col(repository).cast("string").alias("repo"),
                       F.col(owner).cast("string").alias("owner"), text.alias("text"))
    rows = rows.select("doc_id", "k", "h", "repo", "owner",
                       F.concat(*[_spans(F.col("text"), n, *p) for n, p in KINDS.items()]).alias("base"),
                       _spans(F.col("text"), "bare", BARE, 0, 24).alias("bare"),
                       F.regexp_extract_all("text", F.lit(BARE), F.lit(0)).alias("strings"))
    random = F.transform(F.filter("strings", looks_random), lambda s: F.xxhash64(s))
    free = F.filter("bare", lambda b: F.array_contains(F.col("random"), b["value"]) & ~F.exists(
        "base", lambda a: (a["start"] < b["end"]) & (b["start"] < a["end"])))
    return rows.withColumn("random", random).withColumn("bare", free).drop("strings", "random")


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per document: doc_id, its row key (k, h), ``base`` and ``spans``.

    ``base`` are the spans of the named kinds; ``spans`` adds the bare strings
    that look live. Every span says how many repositories and owners hold its
    value and whether it is ``live``: held by fewer than ``example_owners``
    owners. Rows without owner count as one owner; repeated rows get equal
    results; an empty table gives an empty result."""
    found = staged(find_candidates(docs, repository, owner), "secrets")
    each = (found.select("k", "h", "repo", "owner", F.explode(F.concat("base", "bare")).alias("s"))
            .select("k", "h", F.coalesce("repo", F.lit("")).alias("repo"),
                    F.coalesce("owner", F.lit("")).alias("owner"), "s", F.col("s.value").alias("value")))
    held = (each.select("value", "owner", "repo").distinct()
            .groupBy("value", "owner").agg(F.count("*").alias("n"))
            .groupBy("value").agg(F.sum("n").alias("repos"), F.count("*").alias("owners")))
    # a value copied into a third of all documents would meet in one task: salt it
    held = held.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    each = each.withColumn("salt", F.pmod(F.hash("k", "h"), F.lit(SALTS)))
    judged = F.struct(F.col("s.start").alias("start"), F.col("rank"), F.col("s.kind").alias("kind"),
                      F.col("s.end").alias("end"), "repos", "owners",
                      (F.col("owners") < example_owners).alias("live"))
    names = [*KINDS, "bare"]
    rank = F.array_position(F.array(*map(F.lit, names)), F.col("s.kind"))
    marks = (each.join(held, ["value", "salt"]).withColumn("rank", rank)
             .withColumn("judged", judged).groupBy("k", "h")
             .agg(F.sort_array(F.collect_set("judged")).alias("all")))
    none = F.filter(F.array(judged_null()), lambda s: F.lit(False))
    return (found.select("doc_id", "k", "h").join(marks, ["k", "h"], "left")
            .withColumn("all", F.coalesce("all", none))
            .select("doc_id", "k", "h",
                    F.filter("all", lambda s: s["kind"] != "bare").alias("base"),
                    F.filter("all", lambda s: (s["kind"] != "bare") | s["live"]).alias("spans")))


def judged_null() -> Column:
    return F.struct(F.lit(0).alias("start"), F.lit(0).cast("long").alias("rank"),
                    F.lit("").alias("kind"), F.lit(0).alias("end"), F.lit(0).cast("long").alias("repos"),
                    F.lit(0).cast("long").alias("owners"), F.lit(False).alias("live"))


def redact_secrets(docs: DataFrame, marker: str = "[SECRET]", **options) -> DataFrame:
    """The documents with every live-looking span replaced by ``marker``;
    columns and rows stay, ``n_chars`` follows the new text. Copied examples
    are left as they are."""
    live = (scan_secrets(docs, **options).select("k", "h", F.filter("spans", lambda s: s["live"]).alias("cut"))
            .where(F.size("cut") > 0).dropDuplicates(["k", "h"]))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), *row_key())
    text = F.col("d.text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        before = F.when(s["start"] >= acc["at"], F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(marker)))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.coalesce(before, acc["out"]).alias("out"))

    clean = F.when(F.col("cut").isNull(), text).otherwise(F.aggregate(
        "cut", start, step,
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text)))))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return (whole.join(live, ["k", "h"], "left").withColumn("clean", clean)
            .select(*[F.when(F.col("cut").isNull(), F.col(f"d.`{c}`")).otherwise(new[c]).alias(c)
                      if c in new else F.col(f"d.`{c}`") for c in docs.columns]))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the pattern
    matches, and all spans as ``kind:start:end``."""
    found = scan_secrets(table(spark, root, "documents", "doc_id", "text", "source"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
