"""Tests for parsing and normalizing amounts, dates, IDs, names and paths."""

import sys
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.functions import dates, ids, money, paths, text
from tests.helpers import eval_column_function

hypothesis_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)
CANONICAL_UUID = "01234567-89ab-cdef-0123-456789ABCDEF"
UNHYPHENATED_UUID = CANONICAL_UUID.replace("-", "")


def assert_outputs_equal(spark, function, expected):
    assert (
        dict(zip(expected, eval_column_function(spark, function, expected))) == expected
    )


def test_parses_amounts_in_brazilian_and_plain_formats(spark):
    valid_cases = {
        "R$ 1.234,56": "1234.56",
        "R$\xa01.234,56\n": "1234.56",
        "1234.56": "1234.56",
        "R$ 1.234": "1.23",
        "1,234.56": "1.23",
        "R$ -5,00": "-5",
        "1R$2": "12",
        "1,005": "1.01",
        "-1,005": "-1.01",
        "+,5": "0.5",
        "5.": "5",
        "1e3": "1000",
        "1,5E-1": "0.15",
        "1e0000002": "100",
        "9999999999999999.994": "9999999999999999.99",
        "1e-999999999": "0",
        "0e50": "0",
    }
    assert_outputs_equal(
        spark, money.parse_amount, {raw: Decimal(n) for raw, n in valid_cases.items()}
    )


def test_invalid_amounts_parse_to_null(spark):
    invalid_inputs = [
        None,
        "",
        " ",
        "R$",
        "-R$ 5,00",
        "1.234.567",
        "1,2,3",
        "inf",
        "NaN",
        "1d",
        "0x10",
    ]
    invalid_inputs += [
        "١٢",
        "1_000",
        ".",
        "e5",
        ". 1,5",
        "9999999999999999.995",
        "1e2147483647",
    ]
    assert_outputs_equal(spark, money.parse_amount, dict.fromkeys(invalid_inputs))


@hypothesis_settings
@given(st.lists(st.integers(-(10**18) + 1, 10**18 - 1), min_size=50))
def test_formatted_amounts_round_trip(spark, cents):
    values = [Decimal(count).scaleb(-2) for count in cents]
    brl_strings = [
        f"R$ {value:,}".translate(str.maketrans(",.", ".,")) for value in values
    ]
    assert (
        eval_column_function(
            spark, money.parse_amount, [*brl_strings, *map(str, values)]
        )
        == values * 2
    )


def test_dates_ignore_offset_and_timestamps_convert_to_utc(spark):
    valid_cases = {
        " 2024-03-05 ": datetime(2024, 3, 5),
        "2024-03-05 10:00:00.25": datetime(2024, 3, 5, 10, 0, 0, 250_000),
        "2024-03-05T10:00:00Z": datetime(2024, 3, 5, 10),
        "2024-03-05T23:30:00-03:00": datetime(2024, 3, 6, 2, 30),
        "2024-03-05T00:00:00-00:30": datetime(2024, 3, 5, 0, 30),
        "2024-03-05T00:00:00+23:59": datetime(2024, 3, 4, 0, 1),
    }
    assert_outputs_equal(spark, dates.parse_instant, valid_cases)
    assert_outputs_equal(
        spark, dates.parse_day, dict.fromkeys(valid_cases, date(2024, 3, 5))
    )


def test_invalid_dates_parse_to_null(spark):
    invalid_inputs = [
        None,
        "",
        "hoje",
        "today",
        "2024-02-30",
        "05/03/2024",
        "0000-01-01",
        "10:00:00",
    ]
    invalid_inputs += [
        "2024-03-05T24:00:00",
        "2024-03-05T10:00:60",
        "2024-03-05 noon",
        "2024-03-05\n",
    ]
    for function in (dates.parse_day, dates.parse_instant):
        assert_outputs_equal(spark, function, dict.fromkeys(invalid_inputs))


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
            st.integers(-900, 900),
        ),
        min_size=50,
    )
)
def test_formatted_timestamps_round_trip(spark, pairs):
    local_times = [
        ts.replace(tzinfo=timezone(timedelta(minutes=offset))) for ts, offset in pairs
    ]
    iso_strings = [ts.isoformat() for ts in local_times]
    utc_times = [ts.astimezone(timezone.utc).replace(tzinfo=None) for ts in local_times]
    assert eval_column_function(spark, dates.parse_instant, iso_strings) == utc_times
    utc_dates = eval_column_function(
        spark, lambda raw: dates.to_utc_date(dates.parse_instant(raw)), iso_strings
    )
    assert utc_dates == [ts.date() for ts in utc_times]


def test_normalize_uuid_is_idempotent(spark):
    expected = {
        UNHYPHENATED_UUID: CANONICAL_UUID,
        f" {{{CANONICAL_UUID}}}\xa0": CANONICAL_UUID,
        f"lista-{UNHYPHENATED_UUID}": f"lista-{UNHYPHENATED_UUID}",
        " xyz ": "xyz",
        None: "",
    }
    assert_outputs_equal(spark, ids.normalize_uuid, expected)
    assert_outputs_equal(
        spark, ids.normalize_uuid, {value: value for value in expected.values()}
    )


def test_cast_uuid_accepts_only_canonical_or_unhyphenated_ids(spark):
    rejected = dict.fromkeys(
        [
            f" {UNHYPHENATED_UUID}",
            f"{CANONICAL_UUID}\n",
            CANONICAL_UUID.replace("-", "", 1),
            "4711",
        ]
    )
    accepted = dict.fromkeys(
        [UNHYPHENATED_UUID, CANONICAL_UUID], CANONICAL_UUID.lower()
    )
    assert_outputs_equal(spark, ids.cast_uuid, accepted | rejected)


def test_placeholder_tax_numbers_are_null(spark):
    assert_outputs_equal(
        spark, ids.tax_number, {"12.3-4": "1234", "111.1": None, "7": None, "n/a": None}
    )


def test_strip_removes_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    characters = map(chr, range(sys.maxunicode))
    spaces = "".join(c for c in characters if c.isspace() and c not in separators)
    assert_outputs_equal(
        spark,
        text.strip,
        {f"{spaces}a  é{spaces}": "a  é", "\u200bà\x1f": "\u200bà\x1f"},
    )


def test_fold_spelling_normalizes_case_accents_and_whitespace_but_keeps_punctuation(
    spark,
):
    decomposed = "Jose\N{COMBINING ACUTE ACCENT}, Ltda."
    expected = {
        "JOSÉ \xa0Conceição": "jose conceicao",
        decomposed: "jose, ltda.",
        None: None,
    }
    assert_outputs_equal(spark, text.fold_spelling, {**expected, "Øﬁ": "øﬁ"})


def test_splits_path_into_parent_folder_and_base_name(spark):
    expected = {
        "/a/b/ç.x": ("/a/b", "ç.x"),
        "/x": ("/", "x"),
        "x": ("", "x"),
        "/a/": ("/a", ""),
    }
    assert_outputs_equal(
        spark, paths.parent_folder, {path: parts[0] for path, parts in expected.items()}
    )
    assert_outputs_equal(
        spark, paths.base_name, {path: parts[1] for path, parts in expected.items()}
    )
