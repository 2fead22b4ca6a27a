"""Corrected, recovered and erased matches leave the warehouse as a rebuild from its staging would."""

import json

import pytest
from pyspark.sql import functions as F

from matchlake.operators.erasure import names_account, without_accounts_in
from matchlake.plans import load, warehouse
from matchlake.plans.warehouse import Transaction, Warehouse
from matchlake.schemas import CORE_TABLES
from matchlake.session import scratch_path
from matchlake.sources.landed import Landed
from tests.landing import write_landing
from tests.test_laws import contents, m

DERIVED = [name for name in CORE_TABLES if not name.startswith("stg_")] + ["quarantine", "parsed_matches", "team_stat_totals"]


def derived(wh):
    found = contents(wh)
    return {name: found[name] for name in DERIVED}


def loaded(spark, landing):
    return load.full_load(Warehouse(spark, scratch_path(spark, "revised")), Landed.read(spark, landing))


def test_only_the_entries_of_the_account_change():
    # made-up document with unusual spacing, escapes and nested values
    text = '{ "a" : 1.50, "players": [ {"name":"x}\\"{", "account_id" : 5 ,"items":[1, {"name":2}]}, 7, {"account_id":"6","name":null} ],"x":{"players":[{"account_id":5}]} }'
    changed = without_accounts_in(text, {5})
    assert changed == text.replace('{"name":"x}\\"{", "account_id" : 5 ,"items":[1, {"name":2}]}', '{"account_id" :4294967295,"items":[1, {"name":2}]}')
    assert json.loads(changed)["a"] == 1.5
    assert without_accounts_in(text, {7}) == text
    assert without_accounts_in("[]", {5}) == "[]"


def test_accounts_are_seen_in_broken_text(spark):
    texts = ['{"account_id": 12', '{"account_id":"012"}', '{"account_id":123}', '{"id":12}', None]
    rows = spark.createDataFrame([(t,) for t in texts], "raw_json string")
    assert [r[0] for r in rows.select(names_account(F.col("raw_json"), [12])).collect()] == [True, True, False, False, False]


def test_kept_out_documents_are_not_sorted(spark, tmp_path, monkeypatch):
    matches = [(1, m(i, 1700000000 + i, [(i, 0), (i + 1, 128)])) for i in range(1, 5)]
    landing = write_landing(spark, str(tmp_path), matches=matches)
    write, plans = Transaction._write, []

    def watched(tx, name, rows):
        if name == "quarantine":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(tx, name, rows)

    monkeypatch.setattr(Transaction, "_write", watched)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the matches were too many to send to every task
    try:
        wh = loaded(spark, landing)
        monkeypatch.setattr(warehouse, "MANY_ROWS", 2)
        tx = wh.begin()
        removed = tx.remove("quarantine", wh.table("quarantine").where("match_id < 4").select("match_id"))
        assert sorted(r.match_id for r in removed.collect()) == [1, 2, 3]
        assert [r.match_id for r in tx.table("quarantine").collect()] == [4]
        tx.abandon()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert wh.table("quarantine").count() == 4
    assert len(plans) == 2 and not any("SortMergeJoin" in plan for plan in plans)
