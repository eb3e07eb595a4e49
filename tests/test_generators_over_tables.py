import math
from collections import Counter


from ledgerforge.operators.rows import key_pool, mix_pools
from ledgerforge.plans import banking as b
from ledgerforge.plans import usage as us
from ledgerforge.sources.dataset import read_table
from tests.support import data_dir


def within_5se(count, n, p):
    return abs(count - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_usage_log_appends_and_repeats(spark, tmp_path):
    folder = str(tmp_path / "log")
    first = us.generate_usage_log(spark, 5000, 131, folder).count()
    second = us.generate_usage_log(spark, 5000, 131, folder)
    assert first == second.count() == 5000
    both = us.load_usage_log_text(spark, folder)
    assert both.where("login_date is not null").count() > 9000
    ids = Counter(r.id for r in both.select("id").collect())
    assert set(ids) == set(range(1, 5001)) and set(ids.values()) == {2}
    rows = us.usage_log(spark, 20000, 131).collect()
    ages = Counter(r.userage for r in rows)
    assert within_5se(ages[85], 20000, 15 / 70) and min(ages) == 15 and max(a for a in ages if a != 85) == 69
    assert {r.phone_type for r in rows} == set(us.PHONE_BRANDS)
    days = Counter(int(r.login_time.split("-")[2]) for r in rows)
    assert set(days) == set(range(31))
    assert all(r.username.startswith("Role") and 0 <= int(r.username[4:]) <= 99 for r in rows)


def test_transactions_draw_from_the_given_pools(spark):
    root = data_dir("odd")
    corporate, retail, account = (read_table(spark, root, t) for t in ("corporate", "retail", "account"))
    customers = mix_pools(corporate, retail, 500)
    pool = key_pool(account, "account_id", 300)
    trx = b.transactions_from_pools(spark, 8000, 131, customers, pool)
    assert trx.count() == 8000 and trx.select("trx_id").distinct().count() == 8000
    cust_ids = {r.cust_id for r in customers.collect()}
    acc_ids = {r.account_id for r in pool.collect()}
    rows = trx.collect()
    assert {r.cust_id for r in rows} <= cust_ids and {r.target_cust_id for r in rows} <= cust_ids
    assert {r.account_id for r in rows} <= acc_ids and {r.target_account_id for r in rows} <= acc_ids
    per = Counter(r.cust_id for r in rows)
    worst = max(abs(v - 8000 / len(cust_ids)) for v in per.values())
    assert worst <= 5 * math.sqrt(8000 / len(cust_ids)) + 1
    a = b.transactions_from_pools(spark, 8000, 131, customers.repartition(3), pool.repartition(5), partitions=7)
    assert a.exceptAll(trx).count() == 0


def test_cases_over_stored_transactions(spark):
    root = data_dir("odd")
    trx = read_table(spark, root, "trx")
    lines = b.cases_over(trx, 200, 131)
    known = {r.trx_id for r in trx.select("trx_id").collect() if r.trx_id is not None}
    got = lines.collect()
    assert {r.trx_id for r in got} <= known
    per_case_var = 0.95 * 0.05 * 35 + 0.95**2 * (31**2 - 1) / 12
    assert abs(len(got) - 200 * 34.25) <= 5 * math.sqrt(200 * per_case_var)
    assert len({r.ins_id for r in got}) == 200
    assert all(r.ins_id.startswith("vol_") and r.rule_id.startswith("rule_") for r in got)
