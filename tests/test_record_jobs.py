"""Profile-record jobs against a pure-Python model built on ``json.loads``."""

from __future__ import annotations

import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tally.operators.history import periods
from tally.plans import record_jobs as rj
from tests.conftest import as_bag


def _reject(token):
    raise ValueError(token)


def parse(text: str):
    """Model: the object in ``text`` or None (strict RFC 8259, no NaN)."""
    try:
        v = json.loads(text, parse_constant=_reject)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def passes(obj) -> bool:
    f = obj.get("receiveTweets")
    return f is True or (isinstance(f, str) and f == "true")


def typed(obj):
    f = obj.get("receiveTweets")
    if f is True or f == "true":
        return True
    if f is False or f == "false":
        return False
    return None


def friends_of(obj):
    k = obj.get("knows")
    if isinstance(k, dict) and isinstance(k.get("friends"), list):
        return [None if x is None else (x if isinstance(x, str) else json.dumps(x)) for x in k["friends"]]
    return None


def record_json(name, flag) -> str:
    return json.dumps({"name": name, "receiveTweets": flag}, ensure_ascii=False, separators=(",", ":"))


def canon(obj) -> str:
    kept = {k: v for k, v in obj.items() if k != "receiveTweets" and v is not None}
    return json.dumps(kept, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


DIRS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def case(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    lines = pd.read_parquet(f"{d}/profile_lines.parquet")
    lines["obj"] = lines.json.map(parse)
    return d, lines


def objects(lines):
    return lines[lines.obj.notna()]


def test_parse_and_quarantine_partition_lines(spark, case):
    d, lines = case
    parsed = rj.profile_parse(spark, d).collect()
    bad = rj.profile_quarantine(spark, d).collect()
    assert sorted(r.rec_id for r in parsed) == sorted(objects(lines).rec_id)
    assert sorted(r.rec_id for r in bad) == sorted(lines[lines.obj.isna()].rec_id)
    assert len(parsed) + len(bad) == len(lines)
    by_id = {r.rec_id: r for r in parsed}
    for rec_id, obj in zip(objects(lines).rec_id, objects(lines).obj):
        r = by_id[rec_id]
        assert r.name == obj.get("name")
        assert r.friends == friends_of(obj)
        assert r.has_knows == isinstance(obj.get("knows"), dict)
        f = obj.get("receiveTweets")
        want_flag = None if f is None else ("true" if f is True else "false" if f is False else str(f))
        assert r.flag == want_flag


def test_optin_filter_and_typed_projection(spark, case):
    d, lines = case
    objs = objects(lines)
    want = Counter((i, o.get("name")) for i, o in zip(objs.rec_id, objs.obj) if passes(o))
    assert Counter((r.rec_id, r.name) for r in rj.optin_filter(spark, d).collect()) == want
    typed_rows = {r.rec_id: r.receiveTweets for r in rj.profile_typed_projection(spark, d).collect()}
    assert typed_rows == {i: typed(o) for i, o in zip(objs.rec_id, objs.obj)}
    strings = {r.rec_id: r.value for r in rj.profile_json_strings(spark, d).collect()}
    assert strings == {i: record_json(o.get("name"), typed(o)) for i, o in zip(objs.rec_id, objs.obj)}


def test_optin_distinct_and_exports(spark, case):
    d, lines = case
    groups = Counter()
    first = {}
    for o in objects(lines).obj:
        if passes(o):
            key = canon(o)
            groups[key] += 1
            first.setdefault(key, o)
    got = rj.optin_distinct(spark, d).collect()
    assert sum(r.copies for r in got) == sum(groups.values())
    assert sorted(r.copies for r in got) == sorted(groups.values())
    want_values = Counter(record_json(o.get("name"), True) for o in first.values())
    assert Counter(r.value for r in rj.optin_json_export(spark, d).collect()) == want_values
    assert Counter(r.value for r in rj.optin_sql_view(spark, d).collect()) == want_values
    assert Counter(r.value for r in rj.optin_table_append(spark, d).collect()) == want_values


def test_export_appends_double_rows(spark, tiny_dir, scratch):
    folder = f"{scratch}/export"
    once = rj.optin_json_export(spark, tiny_dir, folder).count()
    twice = rj.optin_json_export(spark, tiny_dir, folder).count()
    assert twice == 2 * once
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(files) == 2
    with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
        line = fh.readline()
    assert json.loads(json.loads(line)["value"])["receiveTweets"] is True


def test_table_append_twice(spark, tiny_dir):
    from tally.operators.catalog import ensure_namespace
    from tally.workspace import new_name, new_run_dir

    ns = new_name("t")
    ensure_namespace(spark, ns, new_run_dir(spark, "test"))
    table = f"{ns}.records"
    once = rj.optin_table_append(spark, tiny_dir, table).count()
    assert rj.optin_table_append(spark, tiny_dir, table).count() == 2 * once
    listed = spark.sql(f"SHOW TABLES IN {ns}").where("tableName = 'records'").count()
    assert listed == 1


def test_upsert_latest_and_rerun(spark, case):
    d, lines = case
    best = {}
    for rec_id, ts, o in zip(lines.rec_id, lines.loaded_ts, lines.obj):
        if o is None or not passes(o) or o.get("name") is None:
            continue
        key = (ts, rec_id)
        if o["name"] not in best or key > best[o["name"]][0]:
            best[o["name"]] = (key, rec_id, friends_of(o))
    from tally.operators.catalog import ensure_namespace
    from tally.workspace import new_name, new_run_dir

    ns = new_name("u")
    base = new_run_dir(spark, "test_upsert")
    ensure_namespace(spark, ns, base)
    table = f"{ns}.t"
    first = rj.optin_table_upsert(spark, d, table).collect()
    got = {r.name: (r.last_rec_id, r.friends, r.value) for r in first}
    assert got == {n: (rid, fr, record_json(n, True)) for n, (_, rid, fr) in best.items()}
    again = rj.optin_table_upsert(spark, d, table).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, first), key=repr)


def census_kind(text):
    o = parse(text)
    if o is None:
        return ("corrupt", None)
    if "receiveTweets" not in o:
        return ("absent", None)
    f = o["receiveTweets"]
    if f is None:
        return ("null", None)
    if f is True:
        return ("bool_true", None)
    if f is False:
        return ("bool_false", None)
    if isinstance(f, str):
        return ("string", f)
    if isinstance(f, (int, float)):
        return ("number", str(f))
    return ("other", None)


def test_flag_census(spark, case):
    d, lines = case
    want = Counter(census_kind(t) for t in lines.json)
    got = {(r.kind, r.value): r.n for r in rj.profile_flag_census(spark, d).collect()}
    assert got == dict(want)


def model_links(lines):
    links = Counter()
    for o in objects(lines).obj:
        fr = friends_of(o)
        if o.get("name") is None or fr is None:
            continue
        for f in fr:
            if f is not None:
                links[(o["name"], f)] += 1
    return links


def test_friend_links_and_degrees(spark, case):
    d, lines = case
    links = model_links(lines)
    assert {(r.name, r.friend): r.mentions for r in rj.friend_links(spark, d).collect()} == dict(links)
    out_d, in_d = defaultdict(set), defaultdict(set)
    for a, b in links:
        out_d[a].add(b)
        in_d[b].add(a)
    names = set(out_d) | set(in_d)
    want = {n: (len(out_d[n]), len(in_d[n])) for n in names}
    assert {r.name: (r.out_degree, r.in_degree) for r in rj.friend_degree(spark, d).collect()} == want


def test_friend_components(spark, case):
    d, lines = case
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in model_links(lines):
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {}
    for group in members.values():
        low = min(group, key=lambda s: s.encode())
        for n in group:
            want[n] = (low, len(group))
    got = {r.name: (r.component, r.size) for r in rj.friend_components(spark, d).collect()}
    assert got == want


def test_approx_distinct_names(spark, case):
    d, lines = case
    names = {o.get("name") for o in objects(lines).obj} - {None}
    people = set(names)
    for o in objects(lines).obj:
        people.update(x for x in (friends_of(o) or []) if x is not None)
    row = rj.approx_distinct_names(spark, d).first()
    assert abs(row.names_est - len(names)) <= 0.05 * len(names)
    assert abs(row.people_est - len(people)) <= 0.05 * len(people)


def schema_model(lines):
    types, counts = defaultdict(set), Counter()

    def kind(v):
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "bigint"
        if isinstance(v, float):
            return "double"
        if isinstance(v, str):
            return "string"
        if isinstance(v, dict):
            return "struct"
        return "array"

    def walk(path, v):
        if v is None:
            return
        types[path].add(kind(v))
        counts[path] += 1
        if isinstance(v, dict):
            for k, x in v.items():
                walk(f"{path}.{k}", x)
        elif isinstance(v, list):
            for x in v:
                walk(f"{path}[]", x)

    for o in objects(lines).obj:
        for k, x in o.items():
            walk(k, x)
    out = {}
    for p, ts in types.items():
        if len(ts) == 1:
            t = next(iter(ts))
        elif ts <= {"bigint", "double"}:
            t = "double"
        else:
            t = "string"
        out[p] = (t, counts[p])
    return out


def test_profile_schema_infer(spark, case):
    d, lines = case
    got = {r.path: (r.type, r.non_null) for r in rj.profile_schema_infer(spark, d).collect()}
    assert got == schema_model(lines)


def test_parse_object_strictness(spark):
    from pyspark.sql import functions as F

    from tally.functions.json import parse_object

    cases = ['{"a":1}', ' {"a":1}\t\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},0]',
             '{"a":1},', '[{"a":1}]', '', '   ', 'null', '"s"', "{'a':1}", '{a:1}', '{"a":1,}',
             '{"a":NaN}', '{"a":01}', '{"a":"\\u00e9"}', '{"a":1', '1']
    df = spark.createDataFrame([(c,) for c in cases], "j string")
    got = {r.j: r.ok for r in df.select("j", parse_object("j").isNotNull().alias("ok")).collect()}
    assert got == {c: parse(c) is not None for c in cases}


def test_schema_has_every_level_and_sketches_count_empty_names(spark, scratch):
    deep = "1"
    for _ in range(70):
        deep = '{"a":' + deep + "}"
    rows = [(1, "f", 1, deep), (2, "f", 2, '{"name":""}')]
    lines = spark.createDataFrame(rows, "rec_id long, src_file string, line_no int, json string")
    lines.selectExpr("*", "timestamp'2026-03-01' AS loaded_ts").write.parquet(f"{scratch}/profile_lines.parquet")
    assert rj.approx_distinct_names(spark, scratch).collect()[0].names_est == pytest.approx(1, abs=0.01)
    assert rj.profile_schema_infer(spark, scratch).where("path LIKE 'a%'").count() == 70


def _json_table(spark, folder, lines):
    rows = [(k, "made-up.json", k, line, None) for k, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "rec_id long, src_file string, line_no int, json string, loaded_ts timestamp")
    df.write.mode("append").parquet(f"{folder}/profile_lines.parquet")


def test_repeated_fields_and_numbers_as_written(spark, scratch):
    # Lines made up for the test.
    lines = [
        '{"name":"a","name":"b","receiveTweets":true}',
        '{"name":"c","receiveTweets": 1.50}',
        '{"receiveTweets":1e3,"knows":{"receiveTweets":7}}',
    ]
    _json_table(spark, scratch, lines)
    assert {(r.name, r.flag) for r in rj.profile_parse(spark, scratch).collect()} == {("b", "true"), ("c", "1.50"), (None, "1e3")}
    assert rj.profile_quarantine(spark, scratch).count() == 0
    assert {(r.kind, r.value) for r in rj.profile_flag_census(spark, scratch).collect()} == {
        ("bool_true", None), ("number", "1.50"), ("number", "1e3")}


def test_distinct_compares_numbers_by_value(spark, scratch):
    # Lines made up for the test: the first three say the same.
    lines = [
        '{"name":"a","receiveTweets":true,"followers":100,"knows":{"friends":["x"]},"lang":"de"}',
        '{"lang":"de","followers":1e2,"name":"a","knows":{"friends":["x"]},"receiveTweets":"true"}',
        '{"lang":"de","followers":100.0,"name":"a","knows":{"friends":["x"]},"receiveTweets":true}',
        '{"name":"a","receiveTweets":true,"followers":101,"knows":{}}',
    ]
    _json_table(spark, scratch, lines)
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rj.optin_distinct(spark, scratch).collect()}
    assert got == {("a", "list", ("x",), "de", 100, 3), ("a", "empty", None, None, 101, 1)}


def test_published_view_follows_new_files(spark, scratch, sf_dir):
    line = '{"name":"%s","receiveTweets":true}'
    _json_table(spark, scratch, [line % "a"])
    assert rj.optin_sql_view(spark, scratch, "live_optin").count() == 1
    _json_table(spark, scratch, [line % "b", line % "a"])
    assert sorted(r.value for r in spark.sql("SELECT value FROM live_optin").collect()) == [line % "a", line % "b"]
    same = Counter(r.value for r in rj.optin_sql_view(spark, sf_dir).collect())
    assert same == Counter(r.value for r in rj.optin_values(rj._lines(spark, sf_dir)).collect())


def test_table_export_shows_tables_and_preview(spark, tiny_dir, capsys):
    rj.optin_table_append(spark, tiny_dir)
    shown = capsys.readouterr().out
    assert "optin_records" in shown and '"receiveTweets":true' in shown


def test_export_of_plain_files(spark, scratch):
    # Files made up for the test.
    os.makedirs(f"{scratch}/in")
    for name, text in [("1.json", '{"name":"a","receiveTweets":true}\nnot json\n'), ("2.json", '{"receiveTweets":"true","name":"a"}\n{"name":"b"}')]:
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write(text)
    for run in (1, 2):
        values = [r.value for r in rj.export_optin_files(spark, f"{scratch}/in/*.json", f"{scratch}/out").collect()]
        assert values == ['{"name":"a","receiveTweets":true}'] * run


def _model_records(data_dir):
    table = pd.read_parquet(f"{data_dir}/profile_lines.parquet").sort_values(["loaded_ts", "rec_id"])
    found = [(parse(j), ts) for j, ts in zip(table["json"], table["loaded_ts"])]
    return [(o, ts) for o, ts in found if o is not None and o.get("name") is not None]


def test_consent_history(spark, sf_dir):
    want, last = [], {}
    for obj, ts in _model_records(sf_dir):
        name, state = obj["name"], passes(obj)
        if name in last and last[name][2] == state:
            last[name][5] += 1
            continue
        if name in last:
            last[name][4] = ts
        last[name] = [name, last[name][1] + 1 if name in last else 1, state, ts, None, 1]
        want.append(last[name])
    got = rj.optin_consent_history(spark, sf_dir).collect()
    key = lambda r: (r[0], r[1], r[2], pd.Timestamp(r[3]).tz_localize(None), r[4] and pd.Timestamp(r[4]).tz_localize(None), r[5])
    assert sorted(map(key, got), key=lambda r: r[:2]) == sorted(map(key, want), key=lambda r: r[:2])


def test_periods_keep_rows_without_a_time(spark):
    day = pd.Timestamp("2024-05-01 10:00").to_pydatetime()
    rows = [
        ("a", True, None, 2), ("a", False, None, 1), ("a", True, day, 3), ("a", False, day, 4),
        ("b", True, None, 1), ("b", False, None, 2), ("c", True, day, 1),
    ]
    table = spark.createDataFrame(rows, "name string, state boolean, at timestamp, id long")
    got = sorted((tuple(r) for r in periods(table, "name", "state", "at", "id").collect()), key=lambda r: r[:2])
    assert got == [
        ("a", 1, False, None, None, 1), ("a", 2, True, None, day, 2), ("a", 3, False, day, None, 1),
        ("b", 1, True, None, None, 1), ("b", 2, False, None, None, 1), ("c", 1, True, day, None, 1),
    ]


def test_invite_list(spark, sf_dir):
    records = [o for o, _ in _model_records(sf_dir)]
    opted, names = {o["name"] for o in records if passes(o)}, {o["name"] for o in records}
    listed = defaultdict(set)
    for o in records:
        for friend in friends_of(o) or []:
            if o["name"] in opted and friend is not None and friend not in opted:
                listed[friend].add(o["name"])
    got = {tuple(r) for r in rj.optin_invite_list(spark, sf_dir).collect()}
    assert got == {(n, len(by), n in names) for n, by in listed.items()}


def test_influence_is_near_the_exact_solution(spark, sf_dir):
    import numpy as np

    links = {(r.name, r.friend) for r in rj.friend_links(spark, sf_dir).collect() if r.name != r.friend}
    names = sorted({n for link in links for n in link})
    at, n = {name: k for k, name in enumerate(names)}, len(names)
    step = np.zeros((n, n))
    for a, b in links:
        step[at[b], at[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = {r.name: r.score for r in rj.friend_influence(spark, sf_dir).collect()}
    assert got.keys() == at.keys()
    assert max(abs(got[name] / exact[k] - 1) for name, k in at.items()) < 0.001


def test_only_the_own_field_gives_the_number_as_written(spark, scratch):
    lines = [
        '{"name":"a","receiveTweets":1.50,"knows":{"receiveTweets":1.5}}',
        r'{"name":"b \" 7, \"receiveTweets\":9","receiveTweets": -0.10 , "x":[5, {"receiveTweets":-0.1}]}',
        '{"name":"c","receiveTweets":12345678901234567890123456789012345678901.0,"followers":3}',
    ]
    rows = [(i, x) for i, x in enumerate(lines)]
    spark.createDataFrame(rows, "rec_id long, json string").write.parquet(scratch + "/profile_lines.parquet")
    flags = {r.rec_id: r.flag for r in rj.profile_parse(spark, scratch).collect()}
    assert flags == {0: "1.50", 1: "-0.10", 2: "12345678901234567890123456789012345678901.0"}
    assert {r.value for r in rj.profile_flag_census(spark, scratch).collect()} == set(flags.values())


def test_equal_numbers_make_equal_records_at_any_depth(spark, scratch):
    """Each list holds spellings of one record; no two lists are equal."""
    same = [
        ['{"n":100}', '{"n":1e2}', '{ "n" : 100.0 }', '{"n":0.1E3}'],
        ['{"n":"100"}'], ['{"n":"1e2"}'], ['{"n":100.5}', '{"n":1.005e2}'],
        ['{"a":[1e25,{"b":0,"c":"x 1.0"}]}', '{"a":[10000000000000000000000000,{"c":"x 1.0","b":-0.0}]}'],
        ['{"a":[1e25,{"b":0,"c":"x 1"}]}'], ['[1e-7]', '[0.0000001]'], ['[1e-30]', '[0.1e-29]'], ['[0]', '[0e5]'],
        ["12345678901234567890123"], ["12345678901234567890124"], [r'"\\"', r'"\u005c"'], ['"1.0"'], ["1.0", "1"],
    ]
    lines = ['{"receiveTweets":%s,"x":%s,"name":"n%d"}' % (flag, x, k) for k, own in enumerate(same) for x in own for flag in ("true", '"true"')]
    lines += [f'{{"name":"n0", "x":{x}, "receiveTweets":true}}' for own in same[1:] for x in own]
    spark.createDataFrame(list(enumerate(lines)), "rec_id long, json string").write.parquet(scratch + "/profile_lines.parquet")
    got = sorted((r.name, r.copies) for r in rj.optin_distinct(spark, scratch).collect())
    want = [(f"n{k}", 2 * len(own)) for k, own in enumerate(same)] + [("n0", len(own)) for own in same[1:]]
    assert got == sorted(want)
    assert as_bag(rj.optin_sql_view(spark, scratch).collect()) == as_bag(rj.optin_json_export(spark, scratch).collect())


def test_view_and_export_agree_on_odd_lines(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert as_bag(rj.optin_sql_view(spark, odd).collect()) == as_bag(rj.optin_json_export(spark, odd).collect())
