"""Learning which reported transactions get a suspicious label, and scoring all transactions.

Features come from the transaction itself, its own customer (kind and age)
and its own account (type and offshore flag), so a model trained on labelled
case lines can score any transaction. Training and scoring are Spark ML
pipelines: string indexing, one-hot encoding and logistic regression, fitted
with distributed tree aggregation; scoring is a map over partitions with the
fitted model shipped to the executors.

Held-out evaluation splits by case id, so lines of one case never sit on both
sides of the split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.draws import unit
from ledgerforge.functions.text import decimal_text, integer_text
from ledgerforge.operators.joins import broadcast_bounded, broadcast_counted, broadcast_limit, materialize
from ledgerforge.operators.quality import dedup_by_key
from ledgerforge.plans.investigation import reported_ids, used_slice
from ledgerforge.sources.dataset import read_dataset

CATEGORICAL = [
    "trx_curr", "flag_cash", "flag_crdr", "trx_code", "target_type", "target_third_pay", "target_offshore",
    "kind", "account_type", "offshore",
]
NUMERIC = ["log_amt", "log_balance", "hour", "age", "legal_age", "has_target"]
SEED = 131


def customer_kinds(retail: DataFrame, corporate: DataFrame) -> DataFrame:
    """One row per customer id: kind and the integer age of a single registration (else null)."""
    r = retail.groupBy("cust_id").agg(F.count(F.lit(1)).alias("rn"), F.max(integer_text("age")).alias("age"))
    c = corporate.groupBy("cust_id").agg(F.count(F.lit(1)).alias("cn"), F.max(integer_text("legal_age")).alias("legal_age"))
    return r.join(c, "cust_id", "full").select(
        "cust_id",
        F.when(F.col("rn").isNotNull() & F.col("cn").isNotNull(), "both")
        .when(F.col("rn").isNotNull(), "retail").otherwise("corporate").alias("kind"),
        F.when(F.col("rn") == 1, F.col("age")).alias("age"),
        F.when(F.col("cn") == 1, F.col("legal_age")).alias("legal_age"),
    )


def transaction_features(trx: DataFrame, retail: DataFrame, corporate: DataFrame, account: DataFrame) -> DataFrame:
    """Feature columns for each transaction row (copies included).

    Customer and account tables are cut down to the ids the transactions
    use before they are aggregated and joined, so a small active set of
    customers broadcasts instead of shuffling the transactions.
    """
    acc = used_slice(account.select("account_id", "account_type", "offshore"), "account_id", trx, unique_key=True)
    ids, n = broadcast_counted(trx.select("cust_id").where(F.col("cust_id").isNotNull()).distinct())
    if n <= broadcast_limit(retail):
        retail, corporate = retail.join(ids, "cust_id", "left_semi"), corporate.join(ids, "cust_id", "left_semi")
        customers = broadcast_bounded(customer_kinds(retail, corporate), n)
    else:
        customers = customer_kinds(retail, corporate)
    t = trx.select(
        "trx_id", "cust_id", "account_id", "trx_curr", "flag_cash", "flag_crdr", "trx_code", "target_type",
        "target_third_pay", "target_offshore",
        F.log1p(F.coalesce(decimal_text("trx_amt").cast("double"), F.lit(0.0))).alias("log_amt"),
        F.log1p(F.coalesce(decimal_text("balance_amt").cast("double"), F.lit(0.0))).alias("log_balance"),
        F.coalesce(F.substring("trx_time", 1, 2).try_cast("int"), F.lit(0)).cast("double").alias("hour"),
        F.col("target_cust_id").isNotNull().cast("double").alias("has_target"),
    )
    out = t.join(customers, "cust_id", "left").join(acc, "account_id", "left")
    return out.select(
        *[c for c in out.columns if c not in CATEGORICAL + ["age", "legal_age"]],
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age"),
        F.coalesce(F.col("legal_age").cast("double"), F.lit(0.0)).alias("legal_age"),
    )


def labelled_lines(trx, cases, retail, corporate, account) -> DataFrame:
    """Labelled case lines joined to the features of the transaction they report."""
    n = cases.count()
    reported = dedup_by_key(trx.join(broadcast_bounded(reported_ids(cases), n), "trx_id", "left_semi"), "trx_id")
    feats = transaction_features(reported, retail, corporate, account)
    lines = cases.where(F.col("label").isin("0", "1")).select(
        "ins_id", "trx_id", F.col("label").cast("double").alias("y")
    )
    return lines.join(feats, "trx_id", "inner")


def pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def split_by_case(lines: DataFrame, test_share: float = 0.2, seed: int = SEED) -> DataFrame:
    return lines.withColumn(
        "split", F.when(unit(seed, "model.split", F.coalesce(F.col("ins_id"), F.lit(""))) < test_share, "test").otherwise("train")
    )


def fit(lines: DataFrame) -> PipelineModel:
    """Fits the pipeline; the labelled lines (bounded by the case lines) are cached while it runs."""
    lines = lines.cache()
    try:
        return pipeline().fit(lines)
    finally:
        lines.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``score``: the model's probability of a suspicious label."""
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def case_label_model(trx, cases, retail, corporate, account) -> DataFrame:
    """Every labelled case line with its label, its split and its score; only lines of the split "train" taught the model."""
    lines = materialize(split_by_case(labelled_lines(trx, cases, retail, corporate, account)))
    train = lines.where(F.col("split") == "train")
    if train.select("y").distinct().count() < 2:
        raise ValueError("training needs both labels among the labelled case lines")
    return score(fit(train), lines).select("ins_id", "trx_id", F.col("y").cast("int").alias("label"), "split", "score")


def transaction_risk_scores(trx, cases, retail, corporate, account) -> DataFrame:
    """Every distinct transaction with its suspicion score from a model trained on all labelled lines."""
    model = fit(labelled_lines(trx, cases, retail, corporate, account))
    feats = transaction_features(dedup_by_key(trx, "trx_id"), retail, corporate, account)
    return score(model, feats).select("trx_id", "cust_id", F.col("score").cast("double"))


def run_case_label_model(spark, root):
    t = read_dataset(spark, root)
    return case_label_model(t["trx"], t["str"], t["retail"], t["corporate"], t["account"])


def run_transaction_risk_scores(spark, root):
    t = read_dataset(spark, root)
    return transaction_risk_scores(t["trx"], t["str"], t["retail"], t["corporate"], t["account"])
