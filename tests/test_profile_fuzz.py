"""The profile-line parser against a plain Python reading of the same rules,
on randomly generated lines (made up for the test)."""

import random
import re

from feedscope.sources.profiles import follow_edges, parse_profiles

WS = re.compile(r"^\s+|\s+$")


def py_trim(s):
    return WS.sub("", s)


def py_unquote(s):
    return s[1:-1] if len(s) >= 2 and s.startswith('"') and s.endswith('"') else s


def py_items(body):
    return [x for x in (py_unquote(py_trim(p)) for p in body.split(",")) if x != ""]


def py_parse(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("id,screenName") or py_trim(line) == "":
        return None
    uid = py_unquote(py_trim(line.split(",", 1)[0])) or None
    first_open = line.find("[")
    first_close = line.find("]", first_open + 1) if first_open >= 0 else -1
    last_open = line.rfind("[")
    last_close = line.find("]", last_open + 1) if last_open >= 0 else -1
    if first_open >= 0 and first_close >= 0 and last_open > first_close and last_close >= 0:
        masked = (line[:first_open] + "\x01" + line[first_close + 1:last_open] + "\x02" + line[last_close + 1:])
        tags, friends = py_items(line[first_open + 1:first_close]), py_items(line[last_open + 1:last_close])
    else:
        return None
    f = masked.split(",")
    if len(f) != 9:
        return (uid, None, None, None, None)

    def num(x):
        x = py_trim(x)
        return int(x) if re.fullmatch(r"-?[0-9]+", x) and -2**31 <= int(x) < 2**31 else None
    return (uid, py_trim(f[1]) or None, tags, num(f[3]), friends)


def random_line(rng):
    def ident():
        v = str(rng.randint(1, 40))
        return rng.choice([v, f'"{v}"', f" {v}", f' "{v}" '])

    def group(prefix):
        items = [rng.choice([f'"{prefix}{rng.randint(1, 9)}"', f"{prefix}{rng.randint(1, 9)}", '""', " "])
                 for _ in range(rng.randint(0, 4))]
        sep = rng.choice([", ", ",", " , "])
        return "[" + rng.choice(["", " "]) + sep.join(items) + rng.choice(["", " "]) + "]"

    fields = [ident(), rng.choice(["ana", " bo ", "", "Cy"]), group("#t"),
              rng.choice(["10", "1.2K", "", "-3", "99999999999"]), rng.choice(["3", "n/a", ""]),
              rng.choice(["en", ""]), rng.choice(["1611000000000", ""]), rng.choice(["t1", ""]), group("")]
    line = ",".join(fields)
    return line + rng.choice(["", "", "\r"])


def test_parser_matches_python_reading(spark):
    rng = random.Random(21)
    lines = [random_line(rng) for _ in range(400)] + ["", "\r", "id,screenName,tags,x"]
    df = spark.createDataFrame([("users-2026-03-02-000.csv", i + 1, v) for i, v in enumerate(lines)],
                               "file_name string, line_no int, value string")
    got = {r.line_no: (r.id, r.screen_name, r.tags, r.followers_count, r.friends)
           for r in parse_profiles(df).collect()}
    want = {i + 1: py_parse(v) for i, v in enumerate(lines) if py_parse(v) is not None}
    assert got == want
    edges = {(r.id, r.friend) for r in follow_edges(df).collect()}
    want_edges = {(w[0], f) for w in want.values() if w[0] is not None and w[4] for f in w[4]}
    assert edges == want_edges
