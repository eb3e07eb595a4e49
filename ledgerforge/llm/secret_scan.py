"""Finds credentials in whole texts, and blacks them out.

A rule is a regular expression with a least length for what it must capture.
Most rules need some fixed string, so a trigram index tells which documents
can match at all: it holds, for every trigram that the rules ask for, the
documents that contain it. Intersecting these postings clause by clause
gives the candidates of each rule, and the expression then runs on those
alone. Rules without a needed trigram run on every text.

Everything is a DataFrame expression. Null texts count as empty; repeated
rows are scanned each; positions count code points.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.llm.trigrams import trigram_query
from ledgerforge.operators.joins import broadcast_counted, materialize


class Rule(NamedTuple):
    """A match counts if capture group ``group`` (0: all of it) has at least ``least`` characters.

    ``test`` is a cheaper expression that every text with such a match satisfies, for rules that scan all texts.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    test: str | None = None


#: Rules that need no knowledge of who issued a credential.
GENERAL = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
)
#: What follows the first line of a private key: all up to its last line or, where that is missing, the lines of key data.
#: Key data are long runs of base64 characters (a backslash belongs to escaped line ends) and a last run that is no plain word.
KEY_BODY = (
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):\x20?\S++)*+"
    r"(?:(?:[^A-Za-z0-9\\-]*+[A-Za-z0-9+/=\\]{20,}+)++(?:[^A-Za-z0-9\\-]*+(?![A-Z]?[a-z]*+(?![A-Za-z0-9+/=]))[A-Za-z0-9+/=\\]++)?)?)"
)
#: Published formats of single issuers.
ISSUED = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("git_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("map_service", r"AIza[A-Za-z0-9_-]+", 0, 39),
)
RULES = GENERAL + ISSUED
MASK = "[REMOVED]"
#: A helper column beside those of the documents; names with a space keep clear of theirs.
TRIED = "tried rules"


def _key() -> Column:
    """Rows without an id share a key; at worst a few more texts are searched."""
    return F.coalesce("doc_id", F.lit(-1))


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: each given trigram with the documents whose lower-cased text has it."""
    found = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return documents.select(_key().alias("key"), F.lower("text").alias("folded")).select("key", F.explode(found).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The indexed rules that each document can match: key, kinds. Documents that can match none are left out."""
    clauses = [(rule.kind, clause) for rule in rules for clause in trigram_query(rule.pattern) or []]
    trigrams = sorted({t for _, clause in clauses for t in clause})
    asked = F.create_map(*[x for t in trigrams for x in (F.lit(t), F.array(*[
        F.struct(F.lit(n).alias("clause"), F.lit(1 << clause.index(t)).cast("long").alias("bit"))
        for n, (_, clause) in enumerate(clauses) if t in clause
    ]))])
    whole = F.array(*[F.lit((1 << len(clause)) - 1).cast("long") for _, clause in clauses])
    kinds = F.array(*[F.lit(kind) for kind, _ in clauses])
    return (
        postings(documents, trigrams).select("key", F.explode(asked[F.col("trigram")]).alias("ask"))
        .groupBy("key", F.col("ask.clause").alias("clause")).agg(F.bit_or("ask.bit").alias("bits"))
        .where(F.col("bits") == F.get(whole, F.col("clause")))
        .groupBy("key").agg(F.collect_set(F.get(kinds, F.col("clause"))).alias("kinds"))
    )


def with_candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The documents with ``TRIED``, the indexed rules to try on each; candidates are broadcast where their count allows."""
    found, _ = broadcast_counted(candidates(documents.select("doc_id", "text"), rules).select(F.col("key").alias("tried key"), F.col("kinds").alias(TRIED)))
    return documents.withColumn("tried key", _key()).join(found, "tried key", "left").drop("tried key")


def _tried(text: Column, rule: Rule) -> Column:
    if trigram_query(rule.pattern) is None:
        return F.coalesce(text.rlike(rule.test or rule.pattern), F.lit(False))
    return F.coalesce(F.array_contains(F.col(TRIED), rule.kind), F.lit(False))


def _matches(text: Column, rule: Rule) -> tuple[Column, Column, Column]:
    """All matches, whether each is long enough, and the text around them (one piece more)."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    caught = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), lambda x: F.char_length(x) >= rule.least)
    return found, caught, F.split(text, rule.pattern, -1)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end, rank of the rule) of every row, by start and then by rule."""
    text = F.coalesce("text", F.lit(""))

    def hits(rule: Rule) -> Column:
        found, caught, around = _matches(text, rule)
        each = F.zip_with(F.arrays_zip(found.alias("match"), caught.alias("caught")), around, lambda m, gap: F.struct(
            F.char_length(gap).alias("gap"), F.char_length(m["match"]).alias("length"), m["caught"].alias("caught")
        ))
        return F.when(_tried(text, rule), F.when(F.exists(caught, lambda x: x), each))

    scanned = materialize(with_candidates(documents.select("doc_id", "text"), rules).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *[hits(rule).alias(f"rule_{n}") for n, rule in enumerate(rules)]
    ))
    each = reduce(DataFrame.unionAll, [
        scanned.select("row", F.lit(n).alias("rank"), F.posexplode(f"rule_{n}").alias("place", "hit")) for n in range(len(rules))
    ])
    before = Window.partitionBy("row", "rank").orderBy("place")
    end = F.sum(F.col("hit.gap").cast("long") + F.coalesce("hit.length", F.lit(0))).over(before)
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    spans = (
        each.withColumn("end", end).where("hit.caught")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            (F.col("end") - F.col("hit.length")).alias("start"), "rank", "end", F.get(kinds, F.col("rank")).alias("kind")
        ))).alias("spans"))
    )
    return scanned.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _byte_spans(text: Column, rule: Rule) -> Column:
    """Where the bytes of each long enough match start and end."""
    found, caught, around = _matches(text, rule)
    each = F.zip_with(F.arrays_zip(found.alias("match"), caught.alias("caught")), around, lambda m, gap: F.struct(
        F.octet_length(gap).alias("gap"), F.coalesce(F.octet_length(m["match"]), F.lit(0)).alias("length"), m["caught"].alias("caught")
    ))

    def add(state: Column, hit: Column) -> Column:
        start = state["at"] + hit["gap"]
        span = F.struct(start.alias("start"), (start + hit["length"]).alias("end"))
        spans = F.when(hit["caught"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + hit["length"]).alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate(each, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(_tried(text, rule) & F.exists(caught, lambda x: x), spans).otherwise(none)


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with a mask for each span; spans that overlap share one."""

    def add(state: Column, span: Column) -> Column:
        gap = F.struct(state["at"].alias("start"), span["start"].alias("end"))
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, F.concat(state["gaps"], F.array(gap))).otherwise(state["gaps"]).alias("gaps")
        )

    none = F.array().cast("array<struct<start:int,end:int>>")
    gaps = F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("at"), none.alias("gaps")), add, lambda state: F.concat(
        state["gaps"], F.array(F.struct(state["at"].alias("start"), F.octet_length(text).alias("end")))
    ))
    # Bytes are cut in constant time, characters are not; the array hands the same bytes to every cut.
    cut = F.transform(F.array(text.cast("binary")), lambda data: F.array_join(
        F.transform(gaps, lambda gap: F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast("string")), MASK
    ))
    return F.get(cut, F.lit(0))


def remove_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mask; all other columns stay.

    All rules see the original text, so none hides a part of what another one finds.
    """
    text = F.col("text")
    spans = F.flatten(F.array(*[_byte_spans(text, rule) for rule in rules]))
    tried = with_candidates(documents, rules).withColumn("secret spans", spans)
    masked = F.when(F.size("secret spans") > 0, _masked(text, F.col("secret spans"))).otherwise(text)
    return tried.withColumn("text", masked).select(*documents.columns)


def span_texts(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
