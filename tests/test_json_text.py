"""Fuzz tests comparing the JSON helpers with Python's parser on valid and corrupted synthetic input."""

import json
import random

from pyspark.sql.types import StructType

from duewatch.functions import json_text
from tests.helpers import eval_column_function

SCALARS = [
    *(
        "0",
        "-0",
        "1.10",
        "1e3",
        "-2E-2",
        "12345678901234.565",
        "1e999",
        "true",
        "false",
        "null",
    ),
    *(
        '""',
        '"ação"',
        r'"\u00e3\n"',
        r'"a\\"',
        r'"\"id\":1.50"',
        '":1.50,"',
        '"{[,"',
        '"true"',
    ),
    *(r'"{\"id\":\"x\"}"', '"$1 %s \'"', '"😀"'),
]
JSON_KEYS = ['"id"', r'"\u0069d"', '"ID"', '"ok"', '"who"', r'"x\"id"', '"é"', '""']


def random_members(rng, depth):
    unique_keys = {
        json.loads(key): key for key in rng.sample(JSON_KEYS, rng.randrange(5))
    }
    return [(key, random_value(rng, depth - 1)) for key in unique_keys.values()]


def render_json_object(rng, pairs):
    colon = rng.choice([":", ":", ": ", " :\n"])
    return (
        "{"
        + rng.choice([",", " , "]).join(key + colon + value for key, value in pairs)
        + "}"
    )


def random_value(rng, depth):
    draw = rng.random()
    if depth == 0 or draw < 0.7:
        return rng.choice(SCALARS)
    if draw < 0.8:
        return (
            "["
            + ", ".join(random_value(rng, depth - 1) for _ in range(rng.randrange(3)))
            + "]"
        )
    return render_json_object(rng, random_members(rng, depth))


def parse_raw_members(text):
    """Map each key of a JSON object to its raw value text. Return an empty dict for non-objects."""
    members = {}
    decode = json.JSONDecoder().raw_decode
    remaining = text[1:].lstrip() if text.startswith("{") else "}"
    while not remaining.startswith("}"):
        key, end = decode(remaining)
        remaining = remaining[end:].lstrip(" :\n")
        end = decode(remaining)[1]
        members[key], remaining = remaining[:end], remaining[end:].lstrip(" ,")
    return members


def raw_value_to_text(raw_value):
    return json.loads(raw_value) if raw_value[0] in '"n' else raw_value


def strictly_valid(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False
    return True


def test_is_valid_matches_strict_parser(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "{} x",
        "{}{}",
        "1,2",
        "{}]",
        "1,0] x",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
    ]
    for _ in range(1500):
        text = render_json_object(rng, random_members(rng, 3))
        pos = rng.randrange(len(text))
        texts += [
            text,
            text[:pos] + rng.choice(["", *'"{}[],:\\ 0\t']) + text[pos + 1 :],
        ]
    assert eval_column_function(spark, json_text.is_valid, texts) == list(
        map(strictly_valid, texts)
    )


def test_members_and_elements_preserve_raw_text(spark):
    rng = random.Random(2)
    objects = [random_members(rng, 4) for _ in range(500)]
    actual = eval_column_function(
        spark, json_text.members, [render_json_object(rng, pairs) for pairs in objects]
    )
    assert [list(map(tuple, pairs)) for pairs in actual] == [
        [(json.loads(key), value) for key, value in pairs] for pairs in objects
    ]
    arrays = [[value for _, value in pairs] for pairs in objects]
    assert (
        eval_column_function(
            spark, json_text.elements, [f" [ {' ,'.join(a)}]" for a in arrays]
        )
        == arrays
    )
    assert (
        eval_column_function(
            spark, json_text.members, ['["a", 1]', '"x"', "null", None]
        )
        == [[]] * 4
    )


def test_deeply_nested_value_does_not_affect_siblings(spark):
    rng = random.Random(5)
    objects = [random_members(rng, 3) for _ in range(200)]
    for pairs in objects:
        depth = rng.randrange(1, 9)
        nested = '[{"a" :' * depth + random_value(rng, 2) + " }]" * depth
        pairs.insert(rng.randrange(len(pairs) + 1), ('"deep"', nested))
    actual = eval_column_function(
        spark, json_text.members, [render_json_object(rng, pairs) for pairs in objects]
    )
    arrays = [[value for _, value in pairs] for pairs in objects]
    assert [[pair.value for pair in pairs] for pairs in actual] == arrays
    assert (
        eval_column_function(
            spark, json_text.elements, [f" [ {' ,'.join(a)}\n]" for a in arrays]
        )
        == arrays
    )


def test_deeply_nested_and_long_values_are_not_truncated(spark):
    nested = "[" * 200 + '"é"' + "]" * 200
    long_string = json.dumps('say "hi"\n' * 50_000)
    text = f'{{"a":{nested},"b":{long_string},"c":null,"d":"[é]"}}'
    rebuilt = eval_column_function(
        spark, lambda raw: json_text.build_object(json_text.members(raw)), [text]
    )
    assert rebuilt == [text]
    assert eval_column_function(
        spark, json_text.elements, [f"[{long_string},{nested},2]"]
    ) == [[long_string, nested, "2"]]


def test_read_coerces_values_to_schema(spark):
    def get_expected_fields(item):
        members = parse_raw_members(item)
        who = members.get("who", "null")
        who_id = (
            parse_raw_members(who).get("id", "null") if who.startswith("{") else who
        )
        ok = {"true": True, "false": False}.get(members.get("ok"))
        return (
            raw_value_to_text(members.get("id", "null")),
            ok,
            raw_value_to_text(who_id),
        )

    rng = random.Random(3)
    pages = [
        [
            rng.choice(
                [render_json_object(rng, random_members(rng, 3))] * 9
                + [random_value(rng, 1)]
            )
            for _ in range(rng.randrange(3))
        ]
        for _ in range(3000)
    ]
    item_type = "struct<id: string, ok: boolean, who: struct<id: string>>"
    schema = StructType.fromDDL(f"items array<{item_type}>")
    texts = [f'{{"items":[{",".join(items)}]}}' for items in pages]
    actual = eval_column_function(
        spark, lambda raw: json_text.read(raw, schema)["items"], texts
    )
    for items, rows in zip(pages, actual):
        fields = [(r.id, r.ok, r.who and r.who.id) if r else (None,) * 3 for r in rows]
        assert fields == list(map(get_expected_fields, items)), items


def test_shape_keeps_only_keys_and_types(spark):
    def mask_values(value):
        if isinstance(value, dict):
            return {key: mask_values(child) for key, child in value.items()}
        if isinstance(value, list):
            return list(map(mask_values, value))
        return {str: "", int: 0, float: 0}.get(type(value), value)

    rng = random.Random(4)
    texts = [
        '{"a-1": -5}',
        *(render_json_object(rng, random_members(rng, 3)) for _ in range(500)),
    ]
    shapes = eval_column_function(spark, json_text.shape, texts)
    assert [repr(json.loads(s)) for s in shapes] == [
        repr(mask_values(json.loads(t))) for t in texts
    ]


def test_quote_escapes_only_required_characters(spark):
    texts = ['[a "b" \\ /]', "é😀\u2028", "\t\n\r\b\f", ""]
    expected = [json.dumps(text, ensure_ascii=False) for text in texts]
    assert eval_column_function(spark, json_text.quote, texts) == expected
