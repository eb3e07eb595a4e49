"""How far the coded columns of a dataset lie from the shares the generators declare.

One scan per table counts all its coded values with an aggregation that
combines map-side; only counts travel further.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.operators.joins import materialize
from ledgerforge.sources.dataset import read_table

_FLAG = {"0": 0.5, "1": 0.5}


def _equal(prefix: str, values) -> dict[str, float]:
    names = [f"{prefix}{v}" for v in values]
    return dict.fromkeys(names, 1 / len(names))


def _letters(prefix: str) -> dict[str, float]:
    return _equal(prefix, string.ascii_lowercase)


# Table -> coded column -> declared share of each value.
DECLARED: dict[str, dict[str, dict[str, float]]] = {
    "account": {"account_type": _letters("acc_"), "offshore": _FLAG},
    "corporate": {
        "ind_type": _letters("ind_"), "own_type": _letters("own_"), "reg_curr": _equal("curr_", range(3)),
        "legal_age": _equal("", range(20, 91)),
    },
    "retail": {
        "doc_type": _letters("doc_"), "doc_country": _equal("country_", range(200)), "nation": _letters("nation_"),
        "job": _letters("job_"), "edu": _letters("edu_"), "marriage": _FLAG, "age": _equal("", range(20, 91)),
    },
    "trx": {
        "trx_curr": _equal("curr_", range(3)), "flag_cash": _FLAG, "flag_crdr": _FLAG, "trx_code": _letters("trx_cd_"),
        "target_type": _letters("tgt_"), "target_third_pay": _FLAG, "target_offshore": _FLAG,
    },
    "str": {"label": {"1": 0.4, "0": 0.6}, "rule_id": _letters("rule_"), "p_flag": _FLAG},
}


def distribution_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """Per coded column: filled rows, distinct values, the top value, and the drift from the declared shares.

    Drift is half the sum of the absolute differences of all shares: 0 for a
    column as declared, 1 for one without any declared value.
    """
    column = ["table_name", "column_name"]
    counted = []
    for name, columns in DECLARED.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        counted.append(
            tables[name].select(F.explode(cells).alias("cell")).select(F.lit(name).alias("table_name"), "cell.*")
            .where(F.col("value").isNotNull()).groupBy(*column, "value").agg(F.count(F.lit(1)).alias("n"))
        )
    counts = materialize(reduce(DataFrame.unionByName, counted))
    declared = counts.sparkSession.createDataFrame(
        [(t, c, v, share) for t, columns in DECLARED.items() for c, shares in columns.items() for v, share in shares.items()],
        "table_name string, column_name string, value string, share double",
    )
    totals = counts.groupBy(*column).agg(F.sum("n").alias("total"))
    off = F.abs(F.coalesce(F.col("n") / F.col("total"), F.lit(0.0)) - F.coalesce("share", F.lit(0.0)))
    top = F.min(F.when(F.col("n").isNotNull(), F.struct((-F.col("n")).alias("rarer"), "value")))
    return (
        declared.join(counts, [*column, "value"], "full").join(totals, column, "left").groupBy(*column).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("filled"),
            F.count("n").alias("found"),
            top["value"].alias("top_value"),
            F.when(F.max("total").isNotNull(), F.sum(off) / 2).alias("drift"),
        )
    )


def run_distribution_drift(spark, root):
    return distribution_drift({name: read_table(spark, root, name) for name in DECLARED})
