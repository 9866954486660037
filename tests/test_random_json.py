"""Fuzz JSON parsing with random valid and corrupted payloads, using Python's json module as the reference."""

import json
import math
import random
import re
from collections import Counter
from decimal import Decimal

import pytest

from tests.made_up import create_df, march_timestamp
from touchline.models.documents import EVENT_FIELDS, stg_events
from touchline.quality.drift import event_payload_profile
from touchline.sources.json_files import scan_event_json, vet_event_files

SCALARS = [
    "0",
    "7",
    "-3",
    "2147483648",
    "9223372036854775808",
    "1" + "0" * 45,
    "0.001",
    "2.5",
    "4.0",
    "1e2",
    "-1E-7",
]
SCALARS += [
    "0.12345678901234567890123",
    "12345678901234567890.5",
    "1e-400",
    "1e400",
    "-1e999",
]
SCALARS += ["true", "null", '""', '"7"', '"Pass"', '"NaN"', r'"a\"\\\n"', '"\N{GOAT}"']
KEYS = [
    "id",
    "Id",
    "name",
    "index",
    "type",
    "team",
    "player",
    "location",
    "checksum",
    "a.b",
    "",
    "`",
    "\N{GOAT}",
]
KEYS += ["\N{FULLWIDTH LATIN CAPITAL LETTER A}"]


def random_value(rng: random.Random, depth: int) -> str:
    kind = rng.choice(["scalar", "array", "object", "object"]) if depth else "scalar"
    if kind == "scalar":
        return rng.choice(SCALARS)
    members = [random_value(rng, depth - 1) for _ in range(rng.randint(0, 4))]
    if kind == "array":
        return f"[{', '.join(members)}]"
    return "{" + ",".join(f'"{rng.choice(KEYS)}": {member}' for member in members) + "}"


@pytest.fixture(scope="module")
def payloads() -> list[str]:
    rng, texts = random.Random(11), []
    for _ in range(3000):
        base_fields = '"id": "e", "index": 1, "type": {"name": "Pass"}, "location": [1, 2.5], "team": {"id": 3}'
        extra_fields = [
            f'"{rng.choice(KEYS)}": {random_value(rng, 3)}'
            for _ in range(rng.randint(0, 3))
        ]
        text = (
            "{"
            + ", ".join(rng.sample([base_fields, *extra_fields], len(extra_fields) + 1))
            + "}"
        )
        if rng.random() < 0.3:
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *'{}[],:"0.\t\\'])
                + text[offset + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


@pytest.fixture
def documents(spark, payloads):
    return create_df(
        spark,
        "raw_event_docs",
        [
            (match_id, "e", text, march_timestamp(1))
            for match_id, text in enumerate(payloads)
        ],
    )


def parse(text: str):
    try:
        return json.loads(text, parse_float=Decimal)
    except ValueError:
        return None


def extract_field(value, path: str, sql_type: str):
    for segment in re.findall(r"\w+", path):
        members = (
            dict(enumerate(value))
            if isinstance(value, list)
            else value if isinstance(value, dict) else {}
        )
        value = members.get(int(segment) if segment.isdigit() else segment)
    if sql_type == "double":
        return (
            float(value)
            if type(value) in (int, Decimal) and math.isfinite(value)
            else None
        )
    if sql_type == "string":
        return value if isinstance(value, str) else None
    limit = 2**31 if sql_type == "int" else 2**63
    return value if type(value) is int and -limit <= value < limit else None


def test_staged_fields_match_reference_parser(documents, payloads):
    staged = stg_events(documents).orderBy("match_id").select(*EVENT_FIELDS).collect()
    for text, row in zip(payloads, staged, strict=True):
        assert list(row) == [
            extract_field(parse(text), *field) for field in EVENT_FIELDS.values()
        ], text


def test_payload_profile_matches_reference_parser(documents, payloads):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def iter_fields(value, prefix: str = ""):
        for key, member in value.items() if isinstance(value, dict) else ():
            yield prefix + key, type_names.get(type(member), "number")
            yield from iter_fields(member, f"{prefix}{key}.")

    parsed = map(parse, payloads)
    expected = Counter(
        (extract_field(doc, "type.name", "string"), *field)
        for doc in parsed
        for field in set(iter_fields(doc))
    )
    assert {
        row[:3]: row.event_count for row in event_payload_profile(documents).collect()
    } == expected


def test_event_files_are_fully_parsed_or_rejected(spark, payloads):
    bodies = [
        f"[{first},\n{second}]" for first, second in zip(payloads[::2], payloads[1::2])
    ]
    files = create_df(
        spark,
        "event_files",
        [
            (fetch_id, 1, march_timestamp(5), 200, body)
            for fetch_id, body in enumerate(bodies)
        ],
    )
    expected = {
        (fetch_id, element_no): element
        for fetch_id, elements in enumerate(map(parse, bodies))
        if elements
        and None not in [extract_field(element, "id", "string") for element in elements]
        for element_no, element in enumerate(elements, start=1)
    }
    event_rows = scan_event_json(vet_event_files(files)).collect()
    assert {
        (row.fetch_id, row.element_no): parse(row.event_json) for row in event_rows
    } == expected
