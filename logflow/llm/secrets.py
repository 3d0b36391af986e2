"""Secret scans: credentials in texts, with weak ones confirmed by their missing parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.words import keyed
from logflow.tables import stage

# Secrets that stand on their own: kind -> (pattern, group to measure, characters it needs).
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# Parts of a credential that say little alone.
PARTS = {
    "identifier": r"""AKIA[A-Z0-9]+|(?i:client_?id|account|user(?:name)?|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "endpoint": r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+""",
    # Up to three names in a row, as in "credential: password: ...", so that the last one is not taken for the value.
    "weak": r"""(?:(?i:password|passwd|secret|token|pwd|pass|passphrase|credential|auth|(?:api_?)?key)["']?\x20*[:=]\x20*["']?){1,3}"""
            r"""[A-Za-z0-9+/_.=!@#$%^&*-]{6,}""",
}
LINKED = "linked"
SCOPE = 400


def _pieces(pattern: str, kind: str, worthwhile: Column) -> Column:
    """Matches of ``pattern`` in ``text`` with the length of the text ahead of each."""
    gaps = F.transform(F.split("text", pattern, -1), lambda gap: F.char_length(gap))
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    rows = F.transform(found, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.get(gaps, i).alias("gap"), m.alias("match")))
    return F.when(worthwhile, rows)


def find_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, kind, start, end)`` of every strong secret and every part.

    Places count characters from 0, the end exclusive. Matches of a kind are leftmost and
    do not overlap. Their places are the running sum of match lengths and the text between.
    Parts are looked for only in texts that hold an endpoint or an access key's id, since a
    credential needs one of them.
    """
    rows = keyed(docs, id_col, text_col)
    may_link = F.contains("text", F.lit("://")) | F.col("text").rlike(_long_runs("access"))
    kinds = [_pieces(_long_runs(kind), kind, F.col("text").rlike(_long_runs(kind))) for kind in STRONG]
    kinds += [_pieces(pattern, kind, may_link) for kind, pattern in PARTS.items()]
    found = rows.select("id", "text_hash", F.explode(F.array_compact(F.array(*kinds))).alias("matches")) \
        .select("id", "text_hash", F.inline("matches")) \
        .distinct()
    before = Window.partitionBy("id", "text_hash", "kind").orderBy("nth")
    length = F.char_length("match")
    long_enough = F.lit(True)
    for kind, (pattern, group, least) in STRONG.items():
        measured = F.char_length(F.regexp_extract("match", pattern, group))
        long_enough = F.when(F.col("kind") == kind, measured >= least).otherwise(long_enough)
    return found.withColumn("end", F.sum(F.col("gap") + length).over(before)) \
        .withColumn("start", F.col("end") - length).where(long_enough) \
        .select("id", "text_hash", "kind", "start", "end")


def _long_runs(kind: str) -> str:
    """The kind's pattern; where a match is one run of characters, only runs that are long enough."""
    pattern, group, least = STRONG[kind]
    if group:
        return pattern
    fixed = len(pattern.split("[")[0])
    return pattern.removesuffix("+") + f"{{{least - fixed},}}"


def link_parts(matches: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak secrets that other parts confirm within ``scope`` characters, some of them twice.

    An identifier and an endpoint together confirm one, and so does the id of an access key alone.

    An interval join on stretches of ``scope`` characters. What starts in the same stretch is
    near enough; of the stretch before only the last start matters, and of the one behind only
    the first. So each stretch gives one row for each part, however many matches it has.
    """
    placed = matches.withColumn("stretch", F.floor(F.col("start") / scope))

    def beside(weak: DataFrame, part: str) -> DataFrame:
        near = placed.where(F.col("kind") == part).groupBy("id", "text_hash", "stretch") \
            .agg(F.min("start").alias("first"), F.max("start").alias("last")) \
            .select(F.col("id").alias("part_id"), F.col("text_hash").alias("part_hash"), "first", "last",
                    F.explode(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)),
                                          lambda i: F.col("stretch") + i)).alias("part_stretch"))
        return weak.join(near, F.col("id").eqNullSafe(F.col("part_id"))
                         & (F.col("text_hash") == F.col("part_hash"))
                         & (F.col("stretch") == F.col("part_stretch"))
                         & (F.least(F.abs(F.col("start") - F.col("first")),
                                    F.abs(F.col("start") - F.col("last"))) <= scope), "left_semi")

    weak = placed.where(F.col("kind") == "weak")
    confirmed = beside(beside(weak, "identifier"), "endpoint").unionByName(beside(weak, "access"))
    return confirmed.select("id", "text_hash", F.lit(LINKED).alias("kind"), "start", "end")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 scope: int = SCOPE) -> DataFrame:
    """``(id, text_hash, spans)`` of the documents that hold secrets, one row per id and text.

    ``spans`` are ``(start, rank, end, kind)`` in order of their start, then of their kind:
    those of :data:`STRONG`, then weak secrets that :func:`link_parts` confirms,
    unless a strong one covers them. Null and empty texts hold none.
    """
    matches = stage(find_matches(docs, id_col, text_col), "secret-matches")
    kinds = [*STRONG, LINKED]
    spans = matches.where(F.col("kind").isin(*STRONG)).unionByName(link_parts(matches, scope)) \
        .withColumn("rank", F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")))
    up_to_start = Window.partitionBy("id", "text_hash").orderBy("start")
    covered = F.max(F.when(F.col("kind") != LINKED, F.col("end"))).over(up_to_start) >= F.col("end")
    spans = spans.withColumn("covered", F.coalesce(covered, F.lit(False))) \
        .where((F.col("kind") != LINKED) | ~F.col("covered"))
    return spans.groupBy("id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("start", "rank", "end", "kind"))).alias("spans"))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with ``mask`` in place of every span; spans that overlap become one."""
    state = F.struct(F.array().cast("array<string>").alias("kept"), F.lit(0).cast("bigint").alias("at"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"),
                          F.greatest(F.lit(0), span["start"] - done["at"]).cast("int"))
        kept = F.when(span["start"] >= done["at"], F.concat(done["kept"], F.array(gap, F.lit(mask)))) \
            .otherwise(done["kept"])
        return F.struct(kept.alias("kept"), F.greatest(done["at"], span["end"]).alias("at"))

    return F.aggregate(spans, state, cut, lambda done: F.concat(
        F.array_join(done["kept"], ""),
        F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text))))
