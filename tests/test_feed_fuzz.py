"""Feed-line classification against Python's json module on random lines
(made up for the test): posts, error notices, keep-alives, cut-off lines."""

import json
import random

import pytest

from feedscope.sources.feed import classify_feed_lines


def py_kind(value):
    if value.strip(" \t\n\x0b\x0c\r") == "":
        return "blank"
    try:
        doc = json.loads(value)
    except ValueError:
        return "unreadable"
    if not isinstance(doc, dict):
        return "unreadable"
    if isinstance(doc.get("data"), dict):
        return "post"
    if "errors" in doc:
        return "error"
    return "unreadable"


def random_value(rng):
    post = {"data": {"id": str(rng.randint(1, 99)), "text": rng.choice(["#a b", "café \U0001F600", "", None]),
                     "created_at": "2026-03-06T10:00:00.000Z",
                     "public_metrics": {"like_count": rng.randint(0, 9)}}}
    if rng.random() < 0.2:
        del post["data"]["public_metrics"]
    kind = rng.random()
    if kind < 0.45:
        text = json.dumps(post, ensure_ascii=rng.random() < 0.5)
    elif kind < 0.6:
        text = json.dumps({"errors": [{"title": "rate-limit", "detail": "x"}]})
    elif kind < 0.7:
        text = rng.choice(["", "\r", "   "])
    elif kind < 0.85:
        full = json.dumps(post)
        text = full[: rng.randint(1, len(full) - 1)]
    else:
        text = rng.choice(["[1, 2]", "42", '"just text"', "{}", '{"other": 1}', "not json"])
    return text


def test_kinds_match_python_json(spark):
    rng = random.Random(17)
    values = [random_value(rng) for _ in range(500)]
    df = spark.createDataFrame([("f", i + 1, None, v) for i, v in enumerate(values)],
                               "file_name string, line_no int, landed_at timestamp, value string")
    got = {r.line_no: r.kind for r in classify_feed_lines(df).select("line_no", "kind").collect()}
    assert got == {i + 1: py_kind(v) for i, v in enumerate(values)}


def test_strict_json_and_mistyped_fields(spark):
    post = {"data": {"id": "1", "text": "x", "public_metrics": {"like_count": 3}}}
    metrics = lambda likes: json.dumps({"data": {"id": "1", "public_metrics": {"like_count": likes}}})
    values = [json.dumps(post) + " trailing text", json.dumps(post) * 2, json.dumps(post) + ", " + json.dumps(post),
              json.dumps(post) + ", null", "{'data': {'id': '1'}}", json.dumps(post | {"errors": "odd"}), metrics("7"), metrics("n/a"),
              metrics(1.5), metrics({}), '{"errors": {"title": "x"}}', '{"data": [1]}', '{"data": null, "errors": []}', json.dumps(post) + "\r"]
    df = spark.createDataFrame([("f", i, None, v) for i, v in enumerate(values)],
                               "file_name string, line_no int, landed_at timestamp, value string")
    rows = {r.line_no: r for r in classify_feed_lines(df).collect()}
    assert [rows[i].kind for i in range(len(values))] == [py_kind(v) for v in values]
    assert (rows[5].like_count, rows[6].like_count, rows[7].like_count, rows[9].like_count) == (3, 7, None, None)
    assert rows[0].rejected == values[0] and rows[5].rejected is None


@pytest.mark.parametrize("tail", ["]", "] junk", ",", ',"x"]', " {}", "\r"])
def test_text_after_the_object(spark, tail):
    line = '{"data":{"id":"1"}}' + tail
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, value string")
    # Only white space may follow.
    assert classify_feed_lines(lines).first().kind == ("post" if tail == "\r" else "unreadable")
