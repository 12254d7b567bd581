"""Write-request bodies generated at random, parsed by Spark and by the plain-Python rules."""

import datetime as dt
import random

from tests import record_rules as ref
from tidewater.operators import records as R

VALUES = ['"gold"', '"Gold "', '""', "null", "true", "false", "12", "-3", "2.50", "1e3", '{"x":1}',
          '["a","b"]', '{"a":{"b":[1,2]}}', '"\\u00e9t\\u00e9"', '"line\\nbreak"', '"东港"', "[]", "{}"]
KEYS = ['"100"', '" 100"', "100", "7.0", "-1", '"a\\"b"', "true", "null", '{"k":1}', "[1]", '""']


def _object(rng, n):
    names = ["tier", "city", "note", "tier", "x_id"]
    return "{" + ",".join(f'"{rng.choice(names)}": {rng.choice(VALUES)}' for _ in range(n)) + "}"


def _body(rng):
    kind = rng.random()
    if kind < 0.45:
        members = [f'"key": {rng.choice(KEYS)}', f'"value": {rng.choice([_object(rng, rng.randint(0, 4)), _object(rng, 1), *VALUES[:3]])}']
        rng.shuffle(members)
        if rng.random() < 0.1:
            members.pop()
        return "/process", "{" + ", ".join(members) + "}"
    if kind < 0.9:
        members = [f'"{rng.choice(["100", "7", " 7", "a"])}": {_object(rng, rng.randint(0, 3)) if rng.random() < 0.93 else rng.choice(VALUES)}'
                   for _ in range(rng.randint(0, 5))]
        return "/batchProcess", "{" + ", ".join(members) + "}"
    broken = rng.choice(["", "null", "[1,2]", '{"key": 12, "value": {"tier": "go', "{'key': 1, 'value': {}}", '"text"'])
    return rng.choice(["/process", "/batchProcess", "/other"]), broken


def test_random_bodies_match_rules(spark):
    rng = random.Random(2024)
    rows = []
    for i in range(600):
        path, body = _body(rng)
        rows.append((i, dt.datetime(2018, 1, 1) + dt.timedelta(seconds=i), "n1", path, body))
    requests = spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, node string, path string, body string")
    got = sorted((r.request_id, r.position, r.key, tuple(sorted(r.value.items())))
                 for r in R.parse_writes(requests).collect())
    want = sorted((w[0], w[1], w[4], tuple(sorted(w[5].items()))) for w in ref.write_log(rows))
    assert got == want
    rejected = sorted(r.request_id for r in R.write_rejects(requests).collect())
    assert rejected == sorted(r[0] for r in rows if ref.writes_of(r[3], r[4]) is None)
