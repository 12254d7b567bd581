"""Keyed-line joins, record-store operators and count documents on hand-made rows."""

import datetime as dt


from tidewater.operators import joins as J
from tidewater.operators import ordered as O
from tidewater.operators import records as R

# Made-up person and order lines for the test.
PERSONS = ["1, Okafor, ada, Mill Lane, Leeds", "2, Varga, Imre, Canal Road, New Haven", "01, Zed, a, b, c",
           "10, Ten, x, y, z", "4, Solo, q, r, s", "nocomma", ""]
ORDERS = ["1, 50110, 4", "2, 50222, 9", "3, 50333, 120", "10, 1, 1", "2, 50223, 1", "7", "1 , 9, 9"]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_keyed_lines_and_join(spark):
    persons = J.keyed_lines(_lines(spark, PERSONS))
    orders = J.keyed_lines(_lines(spark, ORDERS))
    keyed = {r.key: r.payload for r in persons.collect()}
    assert keyed["nocomma"] is None and "" not in keyed and keyed["1"] == " Okafor, ada, Mill Lane, Leeds"
    lines = {(r.key, r.line) for r in J.format_joined(J.join_keyed(persons, orders, "right")).collect()}
    assert ("1", " Okafor, ada, Mill Lane, Leeds , 4, 50110 ") in lines
    assert ("3", "null , 120, 50333 ") in lines
    assert ("7", "null ,null,null ") in lines
    assert ("1 ", "null , 9, 9 ") in lines
    assert len([k for k, _ in lines if k == "2"]) == 2
    inner = J.join_keyed(persons, orders, "inner").collect()
    assert {r.key for r in inner} == {"1", "2", "10"}
    counts = {r.key: r.orders for r in J.orders_per_person(persons, orders).collect()}
    assert counts == {"1": 1, "2": 2, "01": 0, "10": 1, "4": 0, "nocomma": 0}
    lonely = {r.key for r in J.persons_without_orders(persons, orders).collect()}
    assert lonely == {"01", "4", "nocomma"}
    ordered = [r.key for r in J.order_by_key(orders).collect()]
    assert ordered.index("10") < ordered.index("2")


def test_split_by_kind(spark):
    mixed = _lines(spark, PERSONS + ORDERS + ["5, okafor, lower", "6, Ünal, x"])
    kinds = {r.value: r.kind for r in J.split_by_kind(mixed).collect()}
    assert kinds["1, Okafor, ada, Mill Lane, Leeds"] == "person"
    assert kinds["1, 50110, 4"] == "order" and kinds["nocomma"] == "order"
    assert kinds["5, okafor, lower"] == "order" and kinds["6, Ünal, x"] == "order"


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i + 1, dt.datetime(2018, 1, 1, 0, 0, t), node, path, body) for i, (t, node, path, body) in enumerate(rows)],
        "request_id bigint, received_at timestamp_ntz, node string, path string, body string")


REQUESTS = [
    (0, "n1", "/process", '{"key": "a", "value": {"tier": "gold", "city": "Oslo"}}'),
    (0, "n1", "/batchProcess", '{"b": {"tier": "gold", "city": "Lima"}, "a": {"tier": "x"}, "a": {"tier": "basic"}}'),
    (4, "n1", "/process", '{"value": {"tier": "gold", "tier": "gold", "city": "Lima", "n": 2.50}, "key": 7}'),
    (9, "n1", "/process", '{"key": true, "value": {}}'),
    (9, "n2", "/process", '{"key": "z", "value": "x"}'),
    (9, "n2", "/batchProcess", '{"q": {}, "r": 5}'),
    (9, "n2", "/process", '{"key": 12, "value": {"tier": "go'),
    (9, "n2", "/process", ""),
    (9, "n2", "/process", "[1,2]"),
    (12, "n2", "/process", '{"key": " a", "value": {"tier": null}}'),
]


def test_merge_is_idempotent(spark):
    cur = spark.createDataFrame([("a", {"t": "1"}), ("b", {"t": "2"})], "key string, value map<string,string>")
    up = spark.createDataFrame([("b", {"t": "3"}), ("c", {})], "key string, value map<string,string>")
    once = R.merge_records(cur, up)
    assert {r.key: (r.value, r.source) for r in once.collect()} == {
        "a": ({"t": "1"}, "current"), "b": ({"t": "3"}, "update"), "c": ({}, "update")}
    twice = R.merge_records(once.select("key", "value"), up)
    assert {r.key: r.value for r in twice.collect()} == {r.key: r.value for r in once.collect()}


def test_sessions_cross_bucket_edges(spark):
    base = dt.datetime(2018, 1, 1, 0, 59, 55)
    offsets = [0, 4, 8, 9, 13, 30, 34, 3600 * 3, 3600 * 3 + 4]
    events = spark.createDataFrame([("n1", base + dt.timedelta(seconds=s)) for s in offsets] +
                                   [("n2", base), ("n2", base)], "node string, received_at timestamp_ntz")
    got = sorted((r.node, r.burst_start, r.burst_end, r.requests)
                 for r in O.sessions(events, "node", "received_at", 4.0).collect())
    def at(s):
        return base + dt.timedelta(seconds=s)
    assert got == [("n1", at(0), at(13), 5), ("n1", at(30), at(34), 2), ("n1", at(10800), at(10804), 2),
                   ("n2", base, base, 2)]


def test_previous_value_sends_rows_once(spark, tmp_path):
    base = dt.datetime(2018, 1, 1, 0, 0, 0)
    hours = [(0, "a"), (0.1, "b"), (0.2, None), (0.3, "c"), (5, "d"), (30, "e"), (30.5, "f")]
    # The row of 5 o'clock comes twice; rows without key or time are left out, but
    # the one without a time counts as the first of its key.
    rows = [("k", base + dt.timedelta(hours=h), n, v) for n, (h, v) in enumerate(hours)]
    rows += [rows[4], ("j", base, 20, "x"), (None, base, 21, "y"), (None, base, 22, "z"), ("k", None, 23, "w")]
    spark.createDataFrame(rows, "key string, at timestamp_ntz, id int, value string").write.parquet(f"{tmp_path}/events")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # A column under a second name, as in a write log.
        events = spark.read.parquet(f"{tmp_path}/events").selectExpr("key", "at", "id", "id as copy", "value")
        found = O.previous_value(events, "key", "at", ["id"], "value", "old")
        got = sorted((r.id, r.copy, r.value or "", r.old or "") for r in found.collect())
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert found.columns == ["key", "at", "id", "copy", "value", "old"]
    assert got == [(0, 0, "a", "w"), (1, 1, "b", "a"), (2, 2, "", "b"), (3, 3, "c", ""), (4, 4, "d", "c"), (4, 4, "d", "d"),
                   (5, 5, "e", "d"), (6, 6, "f", "e"), (20, 20, "x", "")]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_attribute_changes_parse_each_body_once(spark, tmp_path):
    # Made-up write requests for the test.
    bodies = ['{"key": "k", "value": {"a": "1"}}', '{"key": "k", "value": {"a": "2"}}', '{"key": "k", "value": {"b": "2"}}']
    spark.createDataFrame([(n, dt.datetime(2018, 1, 1, 3 * n), "n", "/process", b) for n, b in enumerate(bodies)],
                          "request_id bigint, received_at timestamp_ntz, node string, path string, body string"
                          ).write.parquet(f"{tmp_path}/put_requests")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        changes = R.attribute_changes(R.parse_writes(spark.read.parquet(f"{tmp_path}/put_requests")))
        got = sorted((r.request_id, r.attribute, r.change) for r in changes.collect())
        plan = changes._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == [(0, "a", "added"), (1, "a", "changed"), (2, "a", "removed"), (2, "b", "added")]
    assert plan.count("FileScan") == 1


def test_asof_last(spark):
    base = dt.datetime(2018, 1, 1, 0, 0, 0)
    facts = spark.createDataFrame(
        [("k", base, 1, 0, "v1"), ("k", base + dt.timedelta(hours=5), 2, 0, "v2"), ("j", base, 3, 0, "j1")],
        "key string, received_at timestamp_ntz, request_id bigint, position int, value string")
    probes = spark.createDataFrame(
        [(10, base, "k"), (11, base + dt.timedelta(hours=3), "k"), (12, base + dt.timedelta(hours=5), "k"),
         (13, base - dt.timedelta(seconds=1), "k"), (14, base, None), (15, base, "x")],
        "request_id bigint, received_at timestamp_ntz, key string")
    got = {r.request_id: (r.found, r.value) for r in
           O.asof_last(probes, facts, "key", "received_at", ["request_id", "position"], "value").collect()}
    assert got == {10: (True, "v1"), 11: (True, "v1"), 12: (True, "v2"), 13: (False, None),
                   14: (False, None), 15: (False, None)}


def test_asof_last_reads_facts_once(spark, tmp_path):
    base = dt.datetime(2018, 1, 1, 0, 0, 0)
    def at(hours):
        return base + dt.timedelta(hours=hours)
    facts = [("k", at(0), 1, "v1"), ("k", at(0.2), 2, None), ("k", at(30), 3, "v3"), ("k", at(30), 4, "v4"),
             ("late", at(9), 5, "x"), (None, at(0), 6, "y"), ("unasked", at(0), 7, "z"), ("timeless", None, 8, "t")]
    spark.createDataFrame(facts, "key string, at timestamp_ntz, id int, value string").write.parquet(f"{tmp_path}/facts")
    probes = spark.createDataFrame(
        [("k", at(0.1), "a"), ("k", at(0.3), "b"), ("k", at(29), "c"), ("k", at(30), "d"), ("k", at(30), "d"), ("k", None, "e"),
         ("late", at(8), "f"), (None, at(1), "g"), (None, None, "h"), ("new", at(1), "i"), ("timeless", at(1), "j"),
         ("timeless", None, "k")], "key string, at timestamp_ntz, name string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = O.asof_last(probes, spark.read.parquet(f"{tmp_path}/facts"), "key", "at", ["id"], "value")
        got = sorted((r.name, r.found, r.value or "") for r in found.collect())
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert found.columns == ["key", "at", "name", "found", "value"]
    assert got == [("a", True, "v1"), ("b", True, ""), ("c", True, ""), ("d", True, "v4"), ("d", True, "v4"), ("e", False, ""),
                   ("f", False, ""), ("g", False, ""), ("h", False, ""), ("i", False, ""), ("j", True, "t"), ("k", True, "t")]
    assert plan.count("FileScan") == 1 and "hashpartitioning(key" not in plan
    bare = O.asof_last(probes.select("at", "key"), spark.read.parquet(f"{tmp_path}/facts"), "key", "at", ["id"], "value")
    assert bare.columns == ["at", "key", "found", "value"] and bare.filter("found").count() == 7


DOCS = [
    ("01", "monthcount", '{"_id": {"$oid": "01"}, "2024-02": "5"}'),
    ("02", "monthcount", '{"_id": {"$oid": "02"}, "2024-01": "2"}'),
    ("03", "monthcount", '{"_id": {"$oid": "03"}, "2024-02": " 3"}'),
    ("04", "monthcount", '{"_id": {"$oid": "04"}, "user_id": "9"}'),
    ("05", "monthcount", '{"_id": {"$oid": "05"}, "2024-03": "1e3"}'),
    ("06", "monthcount", '{"_id": {"$oid": "06"}, "2024-03": 4, "2024-03": 6}'),
    ("07", "monthcount", '{"_id": {"$oid": "07"'),
]


def _brute_sessions(rows, gap):
    result = []
    for node in sorted({n for n, _ in rows}):
        times = sorted(t for n, t in rows if n == node)
        start = prev = None
        count = 0
        for t in times:
            if prev is None or (t - prev).total_seconds() > gap:
                if start is not None:
                    result.append((node, start, prev, count))
                start, count = t, 0
            prev, count = t, count + 1
        result.append((node, start, prev, count))
    return sorted(result)


def test_sessions_match_brute_force_with_ties_and_edges(spark):
    import random
    rng = random.Random(7)
    base = dt.datetime(2018, 1, 1, 0, 59, 50)
    rows = []
    for _ in range(400):
        node = rng.choice(["n1", "n1", "n1", "n2", "n3"])
        seconds = rng.choice([rng.randint(0, 7200), rng.randint(0, 40), 10, 14, 18])
        rows.append((node, base + dt.timedelta(seconds=seconds, microseconds=rng.choice([0, 0, 500000]))))
    events = spark.createDataFrame(rows, "node string, received_at timestamp_ntz").repartition(7)
    got = sorted((r.node, r.burst_start, r.burst_end, r.requests)
                 for r in O.sessions(events, "node", "received_at", 4.0, bucket="minute").collect())
    assert got == _brute_sessions(rows, 4.0)
