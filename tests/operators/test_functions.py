from datetime import date
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from histolake.functions import documents, numbers, paths, periods, text
from histolake.functions.columns import literal, quote
from histolake.operators.frames import create_local_df
from tests.support.brute_force import to_integer, to_number


@pytest.fixture
def evaluate(spark):
    def apply(function, data_type, values):
        df = create_local_df(spark, zip(values), f"x {data_type}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return apply


def test_literals_and_identifiers_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "a\nb",
        0.1 + 0.2,
        -5e-324,
        -inf,
        -7,
        None,
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
    assert spark.range(1).toDF("a `b`.c").selectExpr(quote("a `b`.c")).first() == (0,)


def test_null_nan_and_infinity_are_treated_as_missing(evaluate):
    assert (
        evaluate(numbers.finite, "double", [1e308, nan, inf, -inf, None])
        == [1e308] + [None] * 4
    )
    arrays = [[1.0, -0.0], [], [1.0, None], [nan], [2.0, -inf]]
    assert (
        evaluate(numbers.all_finite, "array<double>", arrays)
        == [True, True] + [False] * 3
    )


def test_only_plain_numbers_parse(evaluate):
    decimals = {
        " 1.5 ": 1.5,
        "-.5e1": -5.0,
        "+7.": 7.0,
        "1d": None,
        "1\t": None,
        "NaN": None,
    }
    assert evaluate(numbers.parse_decimal, "string", decimals) == list(
        decimals.values()
    )
    integers = {
        " -3": -3,
        "3.0": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "٣": None,
    }
    assert evaluate(numbers.parse_integer, "string", integers) == list(
        integers.values()
    )


def test_number_parsing_matches_python_for_all_short_strings(evaluate):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.e+- d", repeat=length)
    ]
    decimals = evaluate(
        lambda x: numbers.finite(numbers.parse_decimal(x)), "string", texts
    )
    assert decimals == [to_number(value) for value in texts]
    assert evaluate(numbers.parse_integer, "string", texts) == [
        to_integer(value) for value in texts
    ]


def test_ratios_round_half_up_without_floating_point_error(evaluate):
    def divide_by_thousand(numerator):
        return numbers.rounded_ratio(numerator, lit(1000), decimals=2)

    assert evaluate(divide_by_thousand, "bigint", [1005, 1004, 0]) == [1.01, 1.0, 0.0]


def test_clean_category_trims_spaces_but_not_other_whitespace(evaluate):
    cases = {
        " straße ": "STRASSE",
        "a\t": "A\t",
        "\xa0": "\xa0",
        " ": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert evaluate(text.clean_category, "string", cases) == list(cases.values())


def test_extracts_extension_and_parent_folder(evaluate):
    examples = ["a.b/c/Scan.1.PNG", "a.b/readme", "loose."]
    assert evaluate(paths.extension, "string", examples) == ["png", "", ""]
    assert evaluate(paths.parent_folder, "string", examples) == ["c", "a.b", None]


def test_date_truncation_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    timestamp = lit("2025-08-31T23:59:59").cast("timestamp_ntz")
    actual = (
        session.range(1)
        .select(
            periods.truncate_to_week(timestamp), periods.truncate_to_month(timestamp)
        )
        .first()
    )
    assert actual == (date(2025, 8, 25), date(2025, 8, 1))


def test_json_document_must_be_exactly_one_object(evaluate):
    def is_parsed(document):
        return documents.parse_json_object(document, "a: int").isNotNull()

    # These synthetic documents are intentionally invalid.
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        '{"a": NaN}',
        "1",
        "",
    ]
    invalid += ['{"a": 1},{}] junk', '{"a": 1},{"_digest": ""}]']
    assert evaluate(is_parsed, "string", [' {"a": 1}\n', *invalid]) == [True] + [
        False
    ] * len(invalid)
