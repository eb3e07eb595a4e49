"""From raw documents to packed training sequences.

Each stage reads the documents that the stage before it wrote, and applies its
decisions to them: poor documents go, one of each group of near duplicates
stays, secrets are blacked out, and documents of scarce languages are repeated
until the languages have their shares. The last stage packs what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm import mixing, neardup, packing, rules, secret_scan
from ledgerforge.llm.jobs import LANGUAGE_SHARES
from ledgerforge.llm.tables import read
from ledgerforge.llm.vocabulary import word_tokenizer
from ledgerforge.session import fresh_folder


#: Words whose token ids a worker keeps. Workers still hold memory of the stages before, so these are fewer than when packing alone.
WORDS_KEPT = 250_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rules.accepted(docs, rules.fit_rules(docs, read(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return neardup.one_of_each(docs)


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mask."""
    return secret_scan.remove_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, and those of scarce languages more often."""
    known = mixing.profile(docs, word_tokenizer(), words_kept=WORDS_KEPT)
    return mixing.mixed(docs, mixing.fit_mix(known, LANGUAGE_SHARES, least=1.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in sequences of 4096 tokens."""
    return packing.pack_documents(docs, word_tokenizer(), words_kept=WORDS_KEPT)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", black_out_secrets),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``, each written as Parquet to the shared folder and read again."""
    docs = read(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
