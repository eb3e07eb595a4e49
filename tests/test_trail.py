"""The money trail against a plain search that looks at one transfer after the other."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerforge.plans.trail import reported_money_trail, run_reported_money_trail
from tests.support import data_dir, duck


def search(transfers, reported, owners, hours):
    """trx_id -> (step, holder) by breadth-first search over (trx_id, account, targets, instant)."""
    holder = lambda account: owners.get(account) or account or None
    leaving = defaultdict(list)
    for trx_id, account, _, at in transfers:
        if holder(account):
            leaving[holder(account)].append((at, trx_id))
    rows = {t[0]: t for t in transfers}
    found = {t: 0 for t in rows if t in reported}
    front = list(found)
    while front:
        following = []
        for trx_id in front:
            _, _, targets, at = rows[trx_id]
            for receiver in {holder(a) for a in (targets or "").split("|")} - {None}:
                for later, other in leaving[receiver]:
                    if other not in found and dt.timedelta(0) < later - at <= dt.timedelta(hours=hours):
                        found[other] = found[trx_id] + 1
                        following.append(other)
        front = following
    return {t: (step, holder(rows[t][1])) for t, step in found.items()}


def instant(day, time):
    try:
        return dt.datetime.strptime(f"{day} {time}", "%Y-%m-%d %H:%M:%S") if len(day) == 10 and len(time) == 8 else None
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trail_equals_a_plain_search(spark, folder):
    root = data_dir(folder)
    stored = duck("SELECT DISTINCT trx_id, account_id, target_account_id, trx_date, trx_time, trx_amt FROM trx", root)
    transfers = [(*r[:3], instant(*r[3:5])) for r in stored if instant(*r[3:5])]
    reported = {r[0] for r in duck("SELECT trx_id FROM str WHERE trx_id IS NOT NULL", root)}
    owners = dict(duck("SELECT account_id, min(owner_cust_id) FROM account_owner WHERE owner_cust_id <> '' GROUP BY 1", root))
    got = run_reported_money_trail(spark, root).collect()
    assert len(got) == len({r.trx_id for r in got})
    assert {r.trx_id: (r.step, r.holder) for r in got} == search(transfers, reported, owners, 168)
    assert max(r.step for r in got) > 1
    cents = {r[0]: Decimal(r[5]).quantize(Decimal("0.01"), ROUND_HALF_UP) if (r[5] or "").strip() else None for r in stored}
    at = {t[0]: t[3] for t in transfers}
    assert all(r.trx_amt == cents[r.trx_id] and r.moved_at == at[r.trx_id] for r in got)


def test_limits_of_the_time_money_may_rest(spark):
    # made-up transfers: owner o holds a1 and a2, nobody is known to own b and c
    rows = [
        ("r", "x", "a1|b", "10:00:00"), ("same", "a2", "c", "10:00:00"), ("next", "a2", "c", "10:00:01"), ("last", "b", None, "11:00:00"),
        ("late", "b", "c", "11:00:01"), ("second", "c", "x", "10:30:00"), ("third", "x", "", "10:40:00"), ("none", None, "a1", "10:00:05"),
        ("?", "b", "c", "25:00:00"),
    ]
    trx = spark.createDataFrame([(*r[:3], "1.005", "2016-05-01", r[3]) for r in rows], "trx_id string, account_id string, target_account_id string, trx_amt string, trx_date string, trx_time string")
    cases = spark.createDataFrame([("r",), ("r",), (None,), ("unknown",)], "trx_id string")
    owners = spark.createDataFrame([("a1", "o"), ("a2", "o"), ("b", ""), ("c", None)], "account_id string, owner_cust_id string")
    got = {r.trx_id: (r.step, r.holder) for r in reported_money_trail(trx, cases, owners, hours=1).collect()}
    assert got == {"r": (0, "x"), "next": (1, "o"), "last": (1, "b"), "second": (2, "c"), "third": (3, "x")}
    assert reported_money_trail(trx, cases.limit(0), owners).count() == 0
    assert reported_money_trail(trx.limit(0), cases, owners).count() == 0
