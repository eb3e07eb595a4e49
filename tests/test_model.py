from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerforge.plans import model as ml
from ledgerforge.sources.dataset import read_dataset
from tests.support import bag, data_dir, duck, rows_of


def auc(scored, split: str) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored.where(F.col("split") == split))


def test_every_labelled_line_has_a_score(spark):
    root = data_dir("sf0.01")
    scored = ml.run_case_label_model(spark, root)
    want = duck("SELECT ins_id, trx_id, label::INT FROM str WHERE label IN ('0', '1') AND trx_id IN (SELECT trx_id FROM trx)", root)
    assert rows_of(scored.select("ins_id", "trx_id", "label")) == bag(want)
    assert scored.where("score between 0 and 1").count() == len(want)
    assert scored.where("ins_id is not null").groupBy("ins_id").agg(F.count_distinct("split").alias("n")).where("n > 1").isEmpty()


def test_model_learns_a_planted_signal(spark):
    # labels of the stored lines are replaced by a made-up rule on the transaction code
    t = read_dataset(spark, data_dir("sf0.1"))
    codes = t["trx"].select("trx_id", "trx_code").dropDuplicates(["trx_id"])
    planted = t["str"].drop("label").join(codes, "trx_id", "left").withColumn(
        "label", F.when(F.col("trx_code").isin("trx_cd_a", "trx_cd_b", "trx_cd_c", "trx_cd_d", "trx_cd_e",
                                               "trx_cd_f", "trx_cd_g", "trx_cd_h"), "1").otherwise("0")
    ).drop("trx_code")
    assert auc(ml.case_label_model(t["trx"], planted, t["retail"], t["corporate"], t["account"]), "test") > 0.9


def test_scores_cover_every_transaction(spark):
    root = data_dir("sf0.01")
    t = read_dataset(spark, root)
    scores = ml.run_transaction_risk_scores(spark, root)
    assert scores.count() == t["trx"].select("trx_id").distinct().count()
    bad = scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count()
    assert bad == 0
