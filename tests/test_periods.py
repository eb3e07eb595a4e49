import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators.asof import latest_before
from ledgerforge.operators.intervals import period_blocks
from ledgerforge.plans import accounts, balances, rarity, returns
from tests.support import assert_same, data_dir, duck

FOLDERS = ["sf0.01", "odd"]
JOBS = [
    (balances.run_case_account_balances, balances.CASE_ACCOUNT_BALANCES_SQL),
    (rarity.run_reported_amount_rarity, rarity.REPORTED_AMOUNT_RARITY_SQL),
    (returns.run_transaction_totals, returns.TRANSACTION_TOTALS_SQL),
    (accounts.run_open_accounts_history, accounts.OPEN_ACCOUNTS_HISTORY_SQL),
    (accounts.run_account_delivery_changes, accounts.ACCOUNT_DELIVERY_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_rarity_joins_no_periods(spark):
    """A reported transaction has hundreds of blocks of time, too many to copy to every task or to pair with others."""
    report = rarity.run_reported_amount_rarity(spark, data_dir("sf0.001"))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan
    assert not [line for line in plan.splitlines() if "Join" in line and re.search(r"\bb#", line)]


def test_rarity_moves_rows_before_they_become_blocks(spark):
    report = rarity.run_reported_amount_rarity(spark, data_dir("sf0.001"))
    plan = report._jdf.queryExecution().sparkPlan().toString() + report._jdf.queryExecution().executedPlan().toString()
    for after_window in plan.split("Window ")[1:]:
        if "Exchange" in after_window:
            assert "Generate explode" in after_window.split("Exchange")[0]


@pytest.mark.parametrize("hours", [0, 1, 25, 48])
def test_rarity_equals_a_comparison_of_all_pairs(spark, hours):
    start = dt.datetime(2016, 1, 1)
    # made-up payments on, before and after full hours and days, with a copy, and some without a currency, an amount or a time
    seconds = [h * 3600 + d for h in (0, 1, 2, 24, 25, 26, 48, 49, 71, 72) for d in (-1, 0, 1, 1800)]
    paid = [(f"t{i:02}", "X " if i % 7 else "y", 100 + i % 3, start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    rows = [(i, c, str(a), str(at.date()), str(at.time())) for i, c, a, at in paid]
    odd = [("n1", None, "100", "2016-01-01", "00:00:00"), ("n2", "x", None, "2016-01-01", "00:00:00"), ("n3", "x", "100", "2016-01-01", "?")]
    trx = spark.createDataFrame(rows + rows[:1] + odd, "trx_id string, trx_curr string, trx_amt string, trx_date string, trx_time string")
    cases = spark.createDataFrame([(i,) for i, *_ in rows + rows[:1] + odd] + [(None,)], "trx_id string")
    got = {i: (near, similar) for i, near, similar, _ in rarity.reported_amount_rarity(trx, cases, hours, 1).collect()}
    want = {}
    for i, c, a, at in paid:
        near = [b for j, d, b, when in paid if j != i and d == c and abs(when - at) <= dt.timedelta(hours=hours)]
        want[i] = (len(near), sum(abs(b - a) * 100 <= a for b in near))
    assert got == want


def test_active_customers_lie_near_the_exact_numbers(spark):
    root = data_dir("sf0.1")
    exact = {(c, day): n for c, day, n in duck(returns.EXACT_ACTIVE_CUSTOMERS_SQL, root)}
    got = {(r.currency, r.day): r.active_customers for r in returns.run_rolling_active_customers(spark, root).collect()}
    assert got.keys() == exact.keys()
    errors = sorted(abs(got[k] - n) / n for k, n in exact.items())
    assert errors[-1] <= 0.1 and errors[int(0.99 * len(errors))] <= 0.05


def test_summaries_answer_other_periods(spark):
    trx = spark.createDataFrame(
        [("a", "X ", "2016-01-01"), ("b", "x", "2016-01-02"), ("a", "x", "2016-01-03"), ("c", "x", "2016-01-09"), (None, "x", "2016-01-09"), ("d", "x", "?")],
        "cust_id string, trx_curr string, trx_date string")
    stored = returns.daily_summaries(trx)
    assert sorted(r.active_customers for r in returns.active_customers(stored, 1).collect()) == [1, 1, 1, 1]
    assert [r.active_customers for r in returns.active_customers(stored, 9).sort("day").collect()] == [1, 2, 2, 3]


def test_latest_before_equals_a_search(spark):
    start = dt.datetime(2016, 1, 1)
    # made-up events: one hot key, several at one instant, and keys without any
    events = [("hot", start + dt.timedelta(minutes=37 * (i % 400)), i) for i in range(1000)] + [("rare", start, 1)]
    asked = {(k, start + dt.timedelta(minutes=37 * i + m)) for k in ("hot", "rare", "none") for i in range(0, 500, 7) for m in (0, 1)}
    schema = "k string, at timestamp_ntz, value long"
    got = latest_before(spark.createDataFrame(sorted(asked), "k string, at timestamp_ntz"), spark.createDataFrame(events, schema), "k")
    for key, at, value in got.collect():
        before = [(when, v) for k, when, v in events if k == key and when < at]
        assert value == (max(before)[1] if before else None)
        asked.remove((key, at))
    assert not asked


def test_blocks_fill_a_period_once(spark):
    periods = [(0, 1), (5, 50), (59, 61), (100, 100), (86_399, 86_401), (3_000, 9_000), (12_345, 1_234_567), (86_400, 172_800), (7_300, 7_100 + 3_600)]
    rows = spark.createDataFrame(periods, "a long, b long").withColumn("blocks", period_blocks(F.col("a"), F.col("b"))).collect()
    for row in rows:
        seconds = sorted(s for b in row.blocks for s in range(b.unit * b.block, b.unit * (b.block + 1)))
        assert seconds == list(range(row.a, row.b))


def test_equal_deliveries_have_no_changes(spark):
    rows = [("a", None, ""), ("b", "", None), ("c", "x", "y")]
    old = spark.createDataFrame(rows, "account_id string, kind string, state string")
    assert accounts.delivery_changes(old, old.repartition(2), "account_id").count() == 0
    new = spark.createDataFrame([("a", "", None), ("c", "x", "y"), ("d", "x", "y")], old.schema)
    assert {tuple(r) for r in accounts.delivery_changes(old, new, "account_id", ranges=2).collect()} == {
        ("a", "changed", "kind,state"), ("b", "removed", None), ("d", "added", None)}
