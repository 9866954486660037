"""Test strict parsing of text cells and JSON fields. The malformed values are synthetic."""

from datetime import date

from tests.made_up import create_df, march_timestamp
from touchline.functions.text import fold_name, parse_match_date, text_to_int
from touchline.models.documents import events_of_type, stg_events


def evaluate_expression(spark, expression, texts) -> dict:
    return dict(
        create_df(spark, "text string", [(text,) for text in texts])
        .select("text", expression("text"))
        .collect()
    )


def create_event_docs_df(spark, payloads: list[str]):
    return create_df(
        spark,
        "raw_event_docs",
        [(1, payload, payload, march_timestamp(1)) for payload in payloads],
    )


def test_integer_parsing(spark):
    expected = {
        "3": 3,
        " 3 ": 3,
        "03": 3,
        "+3": 3,
        "-1": -1,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    expected["0" * 30 + "7"] = 7
    invalid_values = [
        "",
        " ",
        "1.0",
        "1.",
        "n/a",
        "2147483648",
        "\t3",
        "3\n",
        "1 2",
        "+-1",
        "-",
        "1e2",
        "x",
        None,
    ]
    expected |= dict.fromkeys([*invalid_values, "\N{ARABIC-INDIC DIGIT THREE}"])
    assert evaluate_expression(spark, text_to_int, expected) == expected


def test_date_parsing(spark):
    expected = {
        "5/8/2023": date(2023, 8, 5),
        "05/08/2023": date(2023, 8, 5),
        "29/02/2024": date(2024, 2, 29),
    }
    expected |= {
        "1/1/0001": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        "31/12/9999": date(9999, 12, 31),
    }
    invalid_values = [
        "",
        "05/08/23",
        "29/02/2023",
        "0/8/2023",
        "2023-08-05",
        "5/8/2023 ",
        "5/8/2023\n",
        "1/1/0000",
        None,
    ]
    expected |= dict.fromkeys(invalid_values)
    assert evaluate_expression(spark, parse_match_date, expected) == expected


def test_name_normalization_preserves_accents_and_punctuation(spark):
    expected = {
        " ASH\N{NO-BREAK SPACE}\t Town\r\n": "ash town",
        "\N{LATIN CAPITAL LETTER E WITH ACUTE}lm F.C.": "\N{LATIN SMALL LETTER E WITH ACUTE}lm f.c.",
    }
    assert evaluate_expression(spark, fold_name, expected) == expected


def test_json_field_is_parsed_only_if_it_matches_column_type(spark):
    expected = {
        '{"index": 3, "period": 1}': (3, 1),
        ' {"index": 1, "period": 1, "index": 2}\n': (2, 1),
        '{"index": 1, "period": 1, "index": "x"}': (None, 1),
        '{"index": 1, "period": 1, "index": null}': (None, 1),
        '{"Index": 3, "period": 1}': (None, 1),
    }
    for invalid_value in (
        '"3"',
        '""',
        "2.5",
        "3.0",
        "1e1",
        "true",
        "[3]",
        '{"period": 2}',
        "2147483648",
    ):
        expected[f'{{"index": {invalid_value}, "period": 1}}'] = (None, 1)
    valid = '{"index": 3, "period": 1}'
    malformed = [
        "",
        "null",
        "7",
        valid[:-1],
        valid + "x",
        valid + valid,
        valid + "]",
        valid + "}",
        valid + ",1",
    ]
    malformed += [
        valid + ',{"checksum": 1}',
        valid + '],"items":[' + valid,
        valid + '],"other":[1',
    ]
    malformed += [
        f"[{valid}]",
        valid.replace('"', "'"),
        valid.replace("3", "NaN"),
        valid.replace("3", "03"),
    ]
    expected |= dict.fromkeys(malformed, (None, None))
    rows = stg_events(create_event_docs_df(spark, list(expected))).collect()
    assert {row.event_id: (row.event_index, row.period) for row in rows} == expected


def test_invalid_nested_fields_become_null_independently(spark):
    expected = {
        '{"location": [1, 2.5, 3], "player": {"id": 7, "name": " A "}}': (
            1.0,
            2.5,
            7,
            " A ",
        ),
        '{"location": ["1", 2e0], "player": {"id": "7", "name": "true"}}': (
            None,
            2.0,
            None,
            "true",
        ),
        '{"location": [1], "player": {"id": 7, "name": 8}}': (1.0, None, 7, None),
        '{"location": [1, 2, "z"], "player": {"id": 7, "name": {"first": "A"}}}': (
            1.0,
            2.0,
            7,
            None,
        ),
        '{"location": ["NaN", true], "player": [{"id": 7}]}': (None, None, None, None),
        '{"location": 1, "player": {"id": 7}, "player": {"name": ""}}': (
            None,
            None,
            None,
            "",
        ),
    }
    rows = stg_events(create_event_docs_df(spark, list(expected))).collect()
    assert {
        row.event_id: (row.x, row.y, row.player_id, row.player_name) for row in rows
    } == expected


def test_event_type_prefilter_handles_unicode_escapes(spark):
    shots = ['{"type": {"name": "Shot"}}', r'{"type": {"name": "Sh\u006ft"}}']
    non_shots = ['{"type": {"name": "Pass"}, "note": "Shot"}', '{"type": "Shot"}']
    result_df = events_of_type(
        create_event_docs_df(spark, shots + non_shots), "Shot", "event_id"
    )
    assert {row.event_id for row in result_df.collect()} == set(shots)
