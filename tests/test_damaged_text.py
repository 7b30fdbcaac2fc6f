"""Fuzz tests comparing the parsers with Python's json and csv modules on synthetic input."""

from __future__ import annotations

import csv
import json
import random
import re

from liftlab.functions.json_text import field_types
from liftlab.operators.items import explode_order_items, with_item_totals
from liftlab.schemas import FILE_LINES, RESTAURANT
from liftlab.sources.csv_lines import parse_csv_lines
from liftlab.sources.json_lines import classify_order_lines
from tests.made_up import to_csv_line
from tests.support import assert_same_rows, make_df

ITEMS = [
    '[{"name":"pie 12\\"","quantity":2.5,"extras":[{"quantity":9}]},{"quantity":"3","note":"é"}]',
    '[{"quantity":1,"name":"a"},7,null,"x",[],{"name":{"n":1},"quantity":[2],"unit_price":-4}]',
]
LINES = [
    '{"order_id":"o1","order_total_amount":12.5,"items":"[{\\"quantity\\":1}]","tags":[1,{}]}',
    '{"customer_id":null, "order_total_amount":"7","order_id":"\\u00e9","rush":true}',
]
# Injection attempts that close any JSON wrapper a parser adds, plus duplicate keys.
INJECTION_SUFFIXES = [
    ",null]}",
    ",null]} junk",
    ',"x":null}}',
    '},"pair":{"x":{}',
    '},"x":{"y":1',
    ',"x":1',
]
TRICKY_ITEMS = [
    *('[{"quantity":2}]' + suffix for suffix in INJECTION_SUFFIXES),
    '[7,{"quantity":2,"note":"a","note":"b"}]',
    '[7,{"quantity":1,"quantity":2},"{\\"quantity\\":5}"]',
]
TRICKY_LINES = ['{"order_id":"x"}' + suffix for suffix in INJECTION_SUFFIXES]
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def make_corrupted_texts(originals, count=6000):
    rng, texts = random.Random(11), set(originals)
    while len(texts) < count:
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            delete_count = rng.choice([0, 0, 1, 1, 5, 200])
            text = (
                text[:offset]
                + rng.choice(["", *"\"\\,:[]{} \t\n0.-ex'"])
                + text[offset + delete_count :]
            )
        texts.add(text)
    return sorted(texts)


def parse_json_or_none(text, expected_type):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def to_float_or_none(value):
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", value
    ):
        return float(value)
    return float(value) if type(value) in (int, float) else None


def test_item_parsing_matches_json_module(spark):
    texts = make_corrupted_texts(ITEMS) + TRICKY_ITEMS
    expected_items = []
    expected_totals = []
    for text in texts:
        items = [
            item if isinstance(item, dict) else {}
            for item in parse_json_or_none(text, list) or ()
        ]
        quantities = [to_float_or_none(item.get("quantity")) for item in items]
        for index, item in enumerate(items):
            name = item.get("name") if isinstance(item.get("name"), str) else None
            expected_items.append(
                (
                    text,
                    index,
                    name,
                    quantities[index],
                    to_float_or_none(item.get("unit_price")),
                )
            )
        valid_quantities = [quantity for quantity in quantities if quantity is not None]
        expected_totals.append(
            (text, sum(valid_quantities) if valid_quantities else None)
        )
    orders_df = make_df(spark, list(zip(texts, texts)), "order_id string, items string")
    assert_same_rows(with_item_totals(orders_df).drop("items"), expected_totals)
    assert_same_rows(explode_order_items(orders_df), expected_items)


def test_order_line_classification_matches_json_module(spark):
    texts = make_corrupted_texts(LINES) + TRICKY_LINES
    expected = []
    for text in texts:
        order = parse_json_or_none(text, dict)
        if order is not None and type(order.get("order_total_amount")) in (
            int,
            float,
            type(None),
        ):
            expected.append(
                (text, "accepted", to_float_or_none(order.get("order_total_amount")))
            )
        else:
            expected.append((text, "rejected" if text.strip() else "skipped", None))
    classified_df = classify_order_lines(
        make_df(spark, [(text, 1, text) for text in texts], FILE_LINES)
    )
    assert_same_rows(
        classified_df.select("file_name", "status", "order_total_amount"), expected
    )


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    numbers = ["1e2", "12345678901234567890.5", "-0.10", "1e999", "1234567890" * 3]
    lines = [
        (literal, 1, f'{{"order_id" : {literal} }}')
        for literal in [*numbers, "01.5", "1."]
    ]
    accepted_df = classify_order_lines(make_df(spark, lines, FILE_LINES)).filter(
        "status = 'accepted'"
    )
    assert_same_rows(
        accepted_df.select("file_name", "order_id"), list(zip(numbers, numbers))
    )


def test_field_types_match_json_module(spark):
    texts = make_corrupted_texts(LINES) + TRICKY_LINES
    expected = [
        (text, name, TYPE_NAMES.get(type(value), "number"))
        for text in texts
        for name, value in (parse_json_or_none(text, dict) or {}).items()
    ]
    lines_df = make_df(spark, [(text,) for text in texts], "text string")
    fields_df = lines_df.withColumn("fields", field_types("text")).selectExpr(
        "text", "inline(fields)"
    )
    assert_same_rows(fields_df, expected)


def test_parse_csv_lines_matches_csv_module(spark):
    rng = random.Random(11)
    texts = [
        to_csv_line(
            "".join(rng.choices('a", \\#é\t', k=rng.randrange(4)))
            for _ in range(num_fields)
        )
        for num_fields in rng.choices(range(1, 9), k=4000)
    ]
    expected = [
        (text, *(field or None for field in (next(csv.reader([text])) + [""] * 6)[:6]))
        for text in texts
        if text.strip()
    ]
    lines_df = make_df(spark, [(text, 2, text) for text in texts], FILE_LINES)
    assert_same_rows(parse_csv_lines(lines_df, RESTAURANT).drop("line_no"), expected)
