"""Paths and types in responses against a plain walk through the parsed JSON."""

import datetime as dt
import json
import os

from caravan import schemas
from caravan.operators.drift import value_types
from caravan.operators.payloads import classify


def walk(value, path="$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(
        type(value), "number")
    yield path, kind
    for key, member in value.items() if kind == "object" else ():
        yield from walk(member, f"{path}.{key}")
    for element in value if kind == "array" else ():
        yield from walk(element, f"{path}[]")


def test_types_of_made_up_bodies_match_a_walk(spark):
    deep = "[" * 11 + "1" + "]" * 11
    bodies = ['{"a": {"b": [1, null, "x", 2.5, true]}, "c.d": {}, "": []}', "[]", "null", "17", '"s"',
              '{"a": 1, "a": {"z": false}}', '[[{"k": 1}, {"k": "1"}], {"k": [null]}]', deep,
              '{"n": 1e400, "m": 123456789012345678901234567890}']
    rows = [(i, 1, "c", "grid", 200, dt.datetime(2025, 1, 1), body) for i, body in enumerate(bodies)]
    parsed = classify(spark.createDataFrame(rows, schemas.WEATHER_PAYLOADS))
    usable = {r.payload_id for r in parsed.where("ok").collect()}
    assert usable >= set(range(8))
    found = {tuple(r) for r in value_types(parsed, ["payload_id"]).collect()}
    assert found == {(i, *kind) for i in usable for kind in walk(json.loads(bodies[i]))}
