"""The reference's two demo scenarios and the edge cases they leave open, as golden tests."""

from __future__ import annotations

import pytest

from frames import ms, write_order_tables
from eventloom.plans import matches, orders, session_tables

C, S, I = "created_events", "shipped_events", "invoice_events"


def _order(key, t):
    return (C, key, t, key, f"{key} order {t}")


def _ship(key, t):
    return (S, key, t, key, f"{key} ship {t}")


def _inv(key, t):
    return (I, key, t, key, f"{key} invoice {t}")


@pytest.fixture(scope="module")
def join_scenario(spark, tmp_path_factory):
    """Eight orders, eight shipments and four invoices; each topic in its send order."""
    ev = [
        _order("0", 0), _order("1", 0), _order("2", 0), _order("3", 0), _order("5", 0), _order("5", 1),
        _order("6", 0), _order("7", 0),
        _ship("0", 10000), _ship("1", 120000), _ship("2", 50000), _ship("4", 0), _ship("5", 10000),
        _ship("6", 5000), _ship("6", 8000), _ship("7", 10000),
        _inv("0", 10000), _inv("1", 10000), _inv("2", 100000), _inv("7", 130000),
    ]
    return write_order_tables(spark, str(tmp_path_factory.mktemp("join")), ev)


def test_join_scenario_pairs(spark, join_scenario):
    p = matches.order_shipment_pairs(spark, join_scenario).toPandas()
    got = sorted((r.key, ms(r.ts)) for r in p.itertuples())
    assert got == sorted([("0", 10000), ("2", 50000), ("5", 10000), ("5", 10000), ("6", 5000), ("6", 8000),
                          ("7", 10000)])


def test_join_scenario_final_rows(spark, join_scenario):
    f = matches.full_order_matches(spark, join_scenario).toPandas()
    assert sorted((r.key, ms(r.ts)) for r in f.itertuples()) == [("0", 10000), ("2", 100000)]
    row = f[f.key == "2"].iloc[0]
    assert (row.someField1, row.someField2, row.someField3) == ("2 order 0", "2 ship 50000", "2 invoice 100000")


def test_join_stage_trace_labels_every_row(spark, join_scenario):
    import json

    t = matches.join_stage_trace(spark, join_scenario).toPandas()
    assert (t.stage == "middle").sum() == 7 and (t.stage == "final").sum() == 2
    for r in t.itertuples():
        rec = json.loads(r.record)
        assert list(rec) == ["correlationId", "someField1", "someField2", "someField3"]
        assert (rec["someField3"] is None) == (r.stage == "middle")


@pytest.fixture(scope="module")
def session_scenario(spark, tmp_path_factory):
    """Orders at 0, shipments 10 s apart, invoices from key 7 down to key 0 (gap 60 s)."""
    ev = [(C, str(k), 0, str(k), f"{k} field1") for k in range(8)]
    ev += [(S, str(k), 10000 * (k + 1), str(k), f"{k} field2") for k in range(8)]
    ev += [(I, str(k), 10000 * (8 - k), str(k), f"{k} field3") for k in reversed(range(8))]
    return write_order_tables(spark, str(tmp_path_factory.mktemp("sessions")), ev)


def test_session_scenario(spark, session_scenario):
    s = orders.order_sessions(spark, session_scenario).toPandas()
    got = {(r.key, ms(r.session_start), ms(r.session_end)): (r.someField1, r.someField2, r.someField3)
           for r in s.itertuples()}
    assert len(got) == 10
    assert got[("0", 0, 10000)] == ("0 field1", "0 field2", None)
    assert got[("0", 80000, 80000)] == (None, None, "0 field3")
    assert got[("1", 0, 70000)] == ("1 field1", "1 field2", "1 field3")
    assert got[("4", 0, 50000)] == ("4 field1", "4 field2", "4 field3")
    assert got[("7", 0, 10000)] == ("7 field1", None, "7 field3")
    assert got[("7", 80000, 80000)] == (None, "7 field2", None)
    assert len(orders.complete_sessions(spark, session_scenario).toPandas()) == 6
    inc = orders.incomplete_sessions(spark, session_scenario).toPandas()
    assert len(inc) == 4 and not inc[["has_created", "has_shipped", "has_invoice"]].all(axis=1).any()


def test_session_changelog_replays_to_sessions(spark, session_scenario):
    ch = session_tables.session_changelog(spark, session_scenario).toPandas()
    assert (ch.op == "upsert").sum() == 24
    # Changes are emitted per key in event order: (event time, seq), a delete
    # before its event's upsert. An event's time is the end of its upsert.
    event_ts = ch[ch.op == "upsert"].set_index("seq").session_end
    ch["event_ts"] = ch.seq.map(event_ts)
    table = {}
    for r in ch.sort_values(["key", "event_ts", "seq", "op"]).itertuples():
        name = (r.key, ms(r.session_start), ms(r.session_end))
        if r.op == "delete":
            table.pop(name, None)
        else:
            table[name] = (r.correlationId, r.someField1, r.someField2, r.someField3)
    s = orders.order_sessions(spark, session_scenario).toPandas()
    want = {(r.key, ms(r.session_start), ms(r.session_end)): (r.correlationId, r.someField1, r.someField2,
                                                              r.someField3) for r in s.itertuples()}
    assert table == want


EDGE_CASES = {
    "band_ends": [_order("k", 100000), _ship("k", 39999), _ship("k", 40000), _ship("k", 160000), _ship("k", 160001)],
    "shipment_first": [_order("k", 100000), _ship("k", 50000), _inv("k", 30000), _inv("k", 160000)],
    "longest_chain": [_order("k", 0), _ship("k", 60000), _inv("k", 120000), _inv("k", 120001)],
}


@pytest.mark.parametrize("case", sorted(EDGE_CASES))
def test_join_edge_cases(spark, tmp_path, case):
    d = write_order_tables(spark, str(tmp_path), EDGE_CASES[case])
    pairs = sorted(ms(t) for t in matches.order_shipment_pairs(spark, d).toPandas().ts)
    full = matches.full_order_matches(spark, d).toPandas()
    if case == "band_ends":
        assert pairs == [100000, 160000]
    elif case == "shipment_first":
        assert [r.someField3 for r in full.itertuples()] == ["k invoice 160000"]
    else:
        assert [r.someField3 for r in full.itertuples()] == ["k invoice 120000"]


def test_gap_is_inclusive(spark, tmp_path):
    d = write_order_tables(spark, str(tmp_path), [_order("a", 0), _order("a", 60000), _order("b", 0),
                                                  _order("b", 60001)])
    s = orders.source_sessions(spark, d).toPandas()
    assert sorted((r.key, r.events) for r in s.itertuples()) == [("a", 2), ("b", 1), ("b", 1)]


def test_later_null_overwrites_and_ids_and_null_keys(spark, tmp_path):
    # Made-up events: a later order with a null field, an order whose payload id
    # differs from its key, and events without a key.
    ev = [(C, "x", 0, "x", "first"), (C, "x", 1000, "x", None), (C, "1", 0, "9", "o"), (S, "1", 1000, "1", "s"),
          (C, None, 0, "n", "n"), (S, None, 0, "n", "n")]
    d = write_order_tables(spark, str(tmp_path), ev)
    s = orders.order_sessions(spark, d).toPandas().set_index("key")
    assert s.loc["x"].someField1 is None
    assert set(s.index) == {"x", "1"}
    p = matches.order_shipment_pairs(spark, d).toPandas()
    assert [(r.key, r.correlationId) for r in p.itertuples()] == [("1", "9")]


def test_exported_copies_count_once(spark, tmp_path):
    ev = [_order("k", 0), _ship("k", 1000)]
    d = write_order_tables(spark, str(tmp_path), ev)
    import os

    import pandas as pd

    path = os.path.join(d, "created_events.parquet")
    twice = pd.concat([pd.read_parquet(path)] * 2)
    d2 = os.path.join(d, "with_copies")
    os.makedirs(d2)
    spark.createDataFrame(twice, spark.read.parquet(path).schema).write.parquet(os.path.join(d2, "created_events.parquet"))
    for t in ("shipped_events", "invoice_events"):
        spark.read.parquet(os.path.join(d, f"{t}.parquet")).write.parquet(os.path.join(d2, f"{t}.parquet"))
    assert len(matches.order_shipment_pairs(spark, d2).toPandas()) == 1
    assert orders.all_source_sessions(spark, d2).toPandas().created.tolist() == [1]


def test_results_ignore_row_order(spark, tmp_path):
    """Rows written in reverse (seq numbers kept) give the same sessions, pairs and changelog."""
    import os

    from frames import ORDER_TABLE_DDL

    ev = [(C, str(k), 0, str(k), f"{k} field1") for k in range(8)]
    ev += [(S, str(k), 10000 * (k + 1), str(k), f"{k} field2") for k in range(8)]
    ev += [(I, str(k), 10000 * (8 - k), str(k), f"{k} field3") for k in reversed(range(8))]
    fwd = write_order_tables(spark, str(tmp_path / "fwd"), ev)
    rev = str(tmp_path / "rev")
    for table, ddl in ORDER_TABLE_DDL.items():
        rows = spark.read.parquet(os.path.join(fwd, f"{table}.parquet")).collect()[::-1]
        spark.createDataFrame(rows, ddl).repartition(3).write.parquet(os.path.join(rev, f"{table}.parquet"))

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(orders.order_sessions(spark, fwd)) == rows(orders.order_sessions(spark, rev))
    assert rows(matches.full_order_matches(spark, fwd)) == rows(matches.full_order_matches(spark, rev))
    assert rows(session_tables.session_changelog(spark, fwd)) == rows(session_tables.session_changelog(spark, rev))


def test_orders_without_a_shipment_within_a_minute(spark, tmp_path):
    from eventloom.plans import matches

    events = [("created_events", "a", 0, "a", "x"), ("shipped_events", "a", 60_000, "a", "y")]
    events += [("created_events", "b", 0, "b", "x"), ("shipped_events", "b", 60_001, "b", "y")]
    events += [("created_events", "c", 90_000, "c", "x"), ("shipped_events", "c", 30_000, "c", "y"), ("created_events", "d", 5, None, None)]
    found = matches.unmatched_orders(spark, write_order_tables(spark, str(tmp_path), events)).collect()
    assert sorted((r.key, ms(r.ts)) for r in found) == [("b", 0), ("d", 5)]
