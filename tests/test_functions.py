"""Test column expressions against known expected values. Malformed inputs are synthetic."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cartlake.functions import dates, json, parsing, ratings, text, vectors


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return evaluate


CASES = {
    parsing.parse_id: {
        "7": 7,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), "-1", "+1", "1.0", "x", "", "７", "7\n"]),
    },
    parsing.parse_quantity: {
        "+3": 3,
        "-2": -2,
        **dict.fromkeys(["2.5", "2.0", str(2**31), ""]),
    },
    parsing.parse_money: {
        "19.995": Decimal("20.00"),
        "-0.005": Decimal("-0.01"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(["99999999.995", "$5", "1,249.00", "1e3", ".5", "5.", ""]),
    },
    parsing.parse_rating: {
        "5": 5,
        **dict.fromkeys(["0", "6", "05", "4.0", "NULL", "", "invalid"]),
    },
    parsing.parse_iso_date: {
        "2024-3-7": date(2024, 3, 7),
        **dict.fromkeys(
            ["2023-02-29", "2024", "2024-03", "3/7/2024", "2024-03-07T10", ""]
        ),
    },
    parsing.parse_mixed_date: {
        **dict.fromkeys(
            [
                "7-Mar-24",
                "3/7/24",
                "mARCH 7, 2024",
                "03-07-2024",
                "03/07/2024",
                "2024-03-07",
            ],
            date(2024, 3, 7),
        ),
        "5-Jan-69": date(2069, 1, 5),
        "5-Jan-70": date(1970, 1, 5),
        **dict.fromkeys(["02-30-2024", "4-Foo-24", "3-7/2024", "13/1/24", "soon", ""]),
    },
    text.strip: {" \ta b\r\n": "a b", "\u00a0a": "\u00a0a"},
    text.is_well_formed_email: {
        **dict.fromkeys(["a@b.example", "a@..b"], True),
        **dict.fromkeys(
            ["a@b", "@b.c", "a@.c", "a@b.", "a@b@c.d", "a b@c.d", "a@b.c\n"], False
        ),
    },
    json.is_json_object: {
        **dict.fromkeys(["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}'], True),
        **dict.fromkeys(
            [
                None,
                "",
                "[]",
                "null",
                '"{}"',
                '{"a": 1',
                "{} x",
                "{}{}",
                "{},{}",
                "{'a': 1}",
            ],
            False,
        ),
        **dict.fromkeys(
            ['{"a": NaN}', '{"a": 01}', '{"a": "\\q"}', '{"a": 1,}'], False
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_returns_expected_values(apply, function):
    expected = CASES[function]
    assert dict(zip(expected, apply(function, expected), strict=True)) == expected


def test_parse_csv_line_handles_very_long_lines(apply):
    long_text = 'a,"' * 20_000
    quoted = '"' + long_text.replace('"', '""') + '"'
    lines = [
        "1,a" + ",x" * 30_000,
        f"1,{quoted},x",
        f"1,{quoted}\r",
        "," * 20_479,
        "," * 20_480,
    ]
    parsed_rows = apply(
        lambda line: parsing.parse_csv_line(line, ["id", "text"]), lines
    )
    assert parsed_rows == [
        ("1", "a"),
        ("1", long_text),
        ("1", long_text),
        (None, None),
        (None, None),
    ]
    malformed_lines = [
        '1,"a' + ",x" * 30_000,
        '1,"a' + ",x" * 30_000 + '"y',
        '1,a"' + ',"x' * 30_000,
    ]
    parsed_rows = apply(
        lambda line: parsing.parse_csv_line(line, ["id", "text"]), malformed_lines
    )
    assert [row.id for row in parsed_rows] == ["1"] * 3


def test_random_fields_round_trip_through_csv(apply):
    rng, alphabet = random.Random(0), 'ab ,"\\\t\0\uffff\ufeff#é🙂\u2028\x85'
    fields = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(6000)]
    records = list(zip(fields[::3], fields[1::3], fields[2::3], strict=True))

    def format_csv_field(field: str) -> str:
        needs_quotes = "," in field or '"' in field or rng.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    lines = [",".join(map(format_csv_field, record)) for record in records]
    assert apply(lambda line: parsing.parse_csv_line(line, "xyz"), lines) == records


def test_json_values_match_by_type(apply):
    json_objects = [
        '{"a": 24}',
        '{"a": "24"}',
        '{"a": [true, 24.0]}',
        '{"a": [[24]]}',
        '{"A": 24}',
    ]

    def find_matching_indices(*search_values):
        matches = apply(
            lambda value: json.variant_contains_any(
                json.extract_json_value(value, "a"), search_values
            ),
            json_objects,
        )
        return [index for index, is_match in enumerate(matches) if is_match]

    assert find_matching_indices(24) == [0, 2]
    assert find_matching_indices("24") == [1]
    assert find_matching_indices(True) == [2]
    assert find_matching_indices() == []


def test_mean_rating_rounds_to_four_decimals_then_two(spark):
    # Double rounding: 4.004975... rounds to 4.0050 and then 4.01, although it is closer to 4.00.
    reviews_df = spark.createDataFrame(
        [(4,)] * 200 + [(5,), (0,), (None,), (9,)], "rating int"
    )
    means_df = reviews_df.agg(
        ratings.precise_mean_rating(ratings.countable_rating()),
        ratings.mean_rating(ratings.countable_rating()),
    )
    assert tuple(means_df.first()) == (Decimal("4.0050"), Decimal("4.01"))


def test_zero_ratings_are_included_only_when_enabled(spark):
    reviews_df = spark.createDataFrame([(5,), (4,), (0,)], "rating int")
    means_df = reviews_df.agg(
        *(
            ratings.mean_rating(ratings.countable_rating(include_zero))
            for include_zero in (False, True)
        )
    )
    assert tuple(means_df.first()) == (Decimal("4.50"), Decimal("3.00"))


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    local_time = datetime(2026, 3, 15, 14, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.timestamp_literal(local_time)).first()[
        0
    ] == datetime(2026, 3, 15, 12)


def test_is_valid_vector(apply):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    actual = apply(
        lambda v: vectors.is_valid_vector(v, 2),
        [[0.0, -1e-30], *invalid_vectors],
        "array<float>",
    )
    assert actual == [True] + [False] * len(invalid_vectors)


def test_cosine_distance(apply):
    input_vectors = [[2.0, 0.0], [0.0, 1.0], [-1.0, 0.0], [0.0, 0.0], [1.0]]
    distances = apply(
        lambda v: vectors.cosine_distance(v, lit([1.0, 0.0])),
        input_vectors,
        "array<float>",
    )
    assert distances == [0, 1, 2, None, None]


def test_vectors_round_trip_through_text(apply):
    input_vectors = [[0.125, -0.3], [2.0**-9, 2.0**100], [], None]
    formatted = apply(vectors.format_vector, input_vectors, "array<float>")
    assert formatted == [
        "[0.12500000,-0.30000001]",
        f"[0.00195312,{2**100}.00000000]",
        "[]",
        None,
    ]
    parsed = apply(lambda value: vectors.parse_vector(value, 2), formatted)
    assert parsed == [
        pytest.approx(input_vectors[0]),
        pytest.approx(input_vectors[1], 1e-5),
        None,
        None,
    ]


def test_format_vector_rounds_exact_binary_value(apply):
    rng = np.random.default_rng(0)
    values = np.append(
        rng.normal(size=3000) * 10.0 ** rng.integers(-12, 14, 3000), [0, -0.0]
    )
    values = np.append(values, np.arange(-50, 50) / 512).astype(np.float32).tolist()
    expected = "[" + ",".join(f"{value:.8f}" for value in values) + "]"
    assert apply(vectors.format_vector, [values], "array<float>") == [expected]
