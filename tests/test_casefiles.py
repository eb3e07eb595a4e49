import json
import os
from collections import Counter

import pytest

from ledgerforge.plans import casefiles
from tests.support import data_dir


def bag(rows):
    """Rows as a multiset, without their null columns."""
    return Counter(frozenset((k, v) for k, v in row.items() if v is not None) for row in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_hold_every_row_of_a_case(spark, folder):
    tables = {n: [r.asDict() for r in spark.read.parquet(f"{data_dir(folder)}/{n}.parquet").collect()] for n in ("trx", "str", "retail", "corporate")}
    trx = {r["trx_id"]: r for r in tables["trx"]}
    got = casefiles.run_case_files(spark, data_dir(folder)).collect()
    assert sorted(r.ins_id for r in got) == sorted({r["ins_id"] for r in tables["str"]} - {None})
    for row in got:
        document = json.loads(row.document)
        lines = [r for r in tables["str"] if r["ins_id"] == row.ins_id]
        held = [trx[i] for i in {r["trx_id"] for r in lines} if i in trx]
        people = {t[c] for t in held for c in ("cust_id", "target_cust_id")} - {None}
        assert document["ins_id"] == row.ins_id
        assert bag(document["lines"]) == bag(lines) and bag(document["transactions"]) == bag(held)
        assert sorted(p["cust_id"] for p in document["parties"]) == sorted(people)
        for party in document["parties"]:
            for name in ("retail", "corporate"):
                assert bag(party[name]) == bag([r for r in tables[name] if r["cust_id"] == party["cust_id"]])
        assert (row.line_count, row.trx_count, row.party_count) == (len(lines), len(held), len(people))


def test_unreadable_documents_are_set_aside(spark, tmp_path):
    folder = str(tmp_path / "files")
    line = json.dumps({"ins_id": "a\n\"é\"", "lines": [{"label": " x "}], "transactions": [], "parties": []})
    casefiles.write_case_files(spark.createDataFrame([(line,)], "document string"), folder)
    with open(os.path.join(folder, "part-broken.txt"), "w") as file:
        file.write('{"ins_id": "b", "lines": [\n{"lines": []}\n[1]\n')  # deliberately broken for the test
    good, bad = casefiles.read_case_files(spark, folder)
    assert [(r.ins_id, r.line_count) for r in good.collect()] == [("a\n\"é\"", 1)]
    assert bad.count() == 3
