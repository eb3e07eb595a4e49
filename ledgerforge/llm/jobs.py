"""Each job of this package over the tables under a data root, with the settings used in production."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm import alignment, fingerprint, language, merkle, mixing, neardup, packing, quality, rules, secret_scan, sharding
from ledgerforge.llm import token_counts, vector_search
from ledgerforge.llm.tables import map_arrow, read, remainder, stored
from ledgerforge.llm.vocabulary import word_tokenizer


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, marking those longer than a training context of 2048 tokens."""
    counts = token_counts.count_tokens(read(spark, root, "documents"), word_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where all documents lie in sequences of 4096 tokens, with a checksum of each piece's ids as little-endian 32-bit numbers."""
    packed = packing.pack_documents(read(spark, root, "documents"), word_tokenizer())
    kept = ["doc_id", "piece", "start", "length", "sequence_id", "offset"]

    def digest(batches):
        for batch in batches:
            data = batch.column("ids").flatten().to_numpy().astype("<i4", copy=False)
            at = np.append(0, np.cumsum(batch.column("length").to_numpy()))
            sums = [crc32(data[lo:hi]) for lo, hi in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield {name: batch.column(name) for name in kept} | {"ids_crc32": sums}

    return map_arrow(packed, digest, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents; every fourth fold is kept out of training to measure them on."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = remainder("doc_id", 4) == 2
    model = quality.fit_quality(documents, labels.where(~held_out))
    return quality.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def run_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents; every third fold is kept out of training to measure it on."""
    documents = read(spark, root, "documents")
    held_out = remainder("doc_id", 3) == 1
    model = language.fit_languages(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def run_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and keep-or-drop verdicts of the quality rules for all documents."""
    documents = read(spark, root, "documents")
    return rules.judge(documents, rules.fit_rules(documents, read(spark, root, "labels")))


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, equal texts together."""
    dealt = sharding.balanced_shards(read(spark, root, "documents"), 8)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every credential in all documents, with a digest of those that the general rules find."""
    found = secret_scan.find_secrets(read(spark, root, "documents"))
    general = F.filter("spans", lambda s: s["rank"] < len(secret_scan.GENERAL))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in secret_scan.GENERAL
    ]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.span_texts(general).cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_texts(F.col("spans")).alias("spans"),
    )


def run_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited form and to the next document."""
    return fingerprint.compare_edited(read(spark, root, "documents"))


#: The share of tokens that each language shall have in the training mix.
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that the languages reach their shares of the mix."""
    known = mixing.profile(read(spark, root, "documents"), word_tokenizer())
    return mixing.document_rates(known, mixing.fit_mix(known, LANGUAGE_SHARES))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return neardup.near_duplicates(read(spark, root, "documents"), size=3, percent=85)


def run_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return vector_search.highest_products(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def run_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proofs that documents belong to the manifest, tried on copies of which a seventh had their length changed."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = F.when(altered, merkle.leaf_digest(n_chars=F.col("n_chars") + 1)).otherwise(merkle.leaf_digest())
    proofs = merkle.certify(read(spark, root, "documents"), claimed=claimed).withColumn("folded_root", merkle.folded(F.col("claimed"), F.col("path")))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def run_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the ids of two tokenizers meet in all documents, and how usual their links are in the whole collection."""
    aligned = alignment.align(read(spark, root, "documents"), *alignment.tokenizer_files())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    brief = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")
    return alignment.link_strength(brief).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
