import csv
import itertools
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import lit

from gleanery.functions import text
from gleanery.functions.csv_text import csv_fields, csv_header, missing_to_null
from gleanery.functions.parsing import (
    assemble_date,
    lenient_date,
    lenient_int,
    map_boolean,
    month_number,
    strict_double,
    strict_int,
)
from gleanery.functions.urls import (
    matches_domain,
    request_key,
    resolve_url,
    strip_query,
    url_host,
)
from tests.support import evaluate_column_function, settings

CASES = {
    text.trim_separators: {", SG": "SG", "a, b,": "a, b"},
    text.trim_currency: {
        "CHF 1850.—": "1850",
        "CHF 0.–": "0",
        "CHF 1850.-": "1850.-",
        "FHC": "",
    },
    text.trim_room_label: {"3,5 Zimmer": "3,5", "85 m²": "85 m²", "Zimmer": ""},
    text.trim_area_unit: {"85 m²": "85", "85 m2": "85 m2"},
    text.trim_white_space: {"\xa0 a b\n\t": "a b", " ": ""},
    text.drop_thousands_mark: {"1’850’000": "1850000", "1'850": "1'850"},
    text.decimal_comma: {"3.5.": "3,5,"},
    text.dots_to_underscores: {"admin.": "admin_", "a.b.c": "a_b_c"},
    text.blank_to_null: {"": None, " ": " "},
    partial(text.sentinel_to_null, sentinel="unknown"): {
        "unknown": None,
        "unknown_x": "unknown_x",
    },
    partial(text.nth_token, position=2): {
        "2300 La Chaux": "La",
        "9000": "",
        "9000  Bern": "",
    },
    lenient_int: {"\xa0+07\n": 7, "-9223372036854775808": -(2**63)}
    | dict.fromkeys(
        [
            "",
            "1’850",
            "1850.-",
            "85.5",
            "1e3",
            "1_000",
            "１２",
            "9223372036854775808",
            "- 1",
        ]
    ),
    strict_int: {"-5": -5, "+05": 5} | dict.fromkeys([" 5", "5\n", "40+", "5.0"]),
    strict_double: {"5.": 5.0, "-.5": -0.5, "7": 7.0}
    | dict.fromkeys([".", "1e3", "NaN", "Infinity", "1.2.3", "1d"]),
    lenient_date: {
        "01.04.2024": date(2024, 4, 1),
        "1.4.2024": date(2024, 4, 1),
        "10.10.1582": date(1582, 10, 10),
    }
    | dict.fromkeys(
        [
            "1.4.24",
            "001.4.2024",
            "31.02.2024",
            "29.02.1500",
            "1.1.0000",
            "1.4.2024\n",
            "sofort",
        ]
    ),
    month_number: {"jan": 1, "dec": 12, "05": 5}
    | dict.fromkeys(["May", "", "+5", "jan,feb", "9" * 30]),
    partial(map_boolean, meanings={"yes": True, "no": False}): {
        "yes": True,
        "no": False,
        "Yes": None,
        "no ": None,
    },
    missing_to_null: {"": None, "n/a": None, "NaN": None, " NA": " NA", "None": "None"},
    csv_header: {
        '\N{BYTE ORDER MARK}"a",b': ["a", "b"],
        "\N{BYTE ORDER MARK}": None,
        '"a': None,
    },
    strip_query: {"h://a/1?s=1#top": "h://a/1", "h://a/1#top": "h://a/1#top"},
    url_host: {
        "https://u@x:p@A.Example:80/a b": "a.example",
        "http://[::1]:8/": "[::1]",
        "h://a?x@b": "a",
    }
    | dict.fromkeys(
        ["mailto:x@a.example", "https://", "//a.example", " https://a.example"]
    ),
    request_key: {
        "h://a?b=1&&a&a#c?z": "h://a?&a&a&b=1",
        "h://a#?b&a": "h://a",
        "h://a?": "h://a?",
        "h?b?&a": "h?a&b?",
    },
}

# Examples from RFC 3986, section 5.4, using the base URL http://a/b/c/d;p?q
RFC_EXAMPLES = """
    g:h g:h | g http://a/b/c/g | ./g http://a/b/c/g | g/ http://a/b/c/g/ | /g http://a/g | //g http://g
    | ?y http://a/b/c/d;p?y | g?y http://a/b/c/g?y | #s http://a/b/c/d;p?q#s | g?y#s http://a/b/c/g?y#s
    | ;x http://a/b/c/;x | . http://a/b/c/ | ./ http://a/b/c/ | .. http://a/b/ | ../g http://a/b/g | ../.. http://a/
    | ../../../../g http://a/g | /./g http://a/g | /../g http://a/g | g. http://a/b/c/g. | ..g http://a/b/c/..g
    | ./../g http://a/b/g | ./g/. http://a/b/c/g/ | g/../h http://a/b/c/h | g;x=1/../y http://a/b/c/y
    | g?y/../x http://a/b/c/g?y/../x | g#s/./x http://a/b/c/g#s/./x | http:g http:g"""


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "function", CASES, ids=lambda function: getattr(function, "func", function).__name__
)
def test_function_returns_expected_values_and_propagates_null(function, ansi):
    cases = {**CASES[function], None: None}
    with settings({"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, evaluate_column_function(function, cases))) == cases


def test_array_functions_handle_short_and_null_arrays():
    arrays = [["", None, " ", "x"], ["a"], [], None]
    assert evaluate_column_function(
        lambda nodes: text.get_nth_node(nodes, 4), arrays, "ARRAY<STRING>"
    ) == ["x", "", "", ""]
    assert evaluate_column_function(text.first_non_empty, arrays, "ARRAY<STRING>") == [
        " ",
        "a",
        None,
        None,
    ]


def test_invalid_dates_are_null():
    dates = evaluate_column_function(
        lambda day: assemble_date(lit(2022), lit(2), day),
        [28, 29, 0, 2**32 + 1, None],
        "BIGINT",
    )
    assert dates == [date(2022, 2, 28), None, None, None, None]


def test_matches_domain_accepts_only_domain_and_subdomains():
    hosts = ["a.example", "www.a.example", "nota.example", "a.example.org", None]
    assert evaluate_column_function(
        lambda host: matches_domain(host, lit("a.example")), hosts
    ) == [True, True, False, False, False]


def test_resolve_url_follows_rfc_3986():
    cases = dict(example.split() for example in RFC_EXAMPLES.split("|"))
    cases |= {
        "": "http://a/b/c/d;p?q",
        " \nG%2f?# ": "http://a/b/c/G%2f?#",
        "HTTP://A/x//../y": "HTTP://A/x/y",
        None: None,
    }
    cases |= {"g:.././h": "g:h", "g:h/../i": "g:/i"}
    resolved = evaluate_column_function(
        lambda href: resolve_url(lit("http://a/b/c/d;p?q#old"), href), cases
    )
    assert dict(zip(cases, resolved)) == cases


def test_resolve_url_treats_empty_base_path_as_root():
    assert (
        evaluate_column_function(
            lambda base: resolve_url(base, lit("g")), ["http://a", "http://a?x/y"]
        )
        == ["http://a/g"] * 2
    )


def test_csv_fields_round_trips_csv_writer_output():
    class EchoBuffer:
        write = staticmethod(str)

    records = [
        list(fields)
        for fields in itertools.product(["", " a ", '"', 'x,"y"', ",", "é"], repeat=3)
    ]
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        lines = [
            csv.writer(EchoBuffer, quoting=quoting, lineterminator="").writerow(fields)
            for fields in records
        ]
        assert evaluate_column_function(csv_fields, lines) == records


def test_csv_fields_preserves_text_after_closing_quote():
    assert evaluate_column_function(csv_fields, ['"a""b"c"",d']) == [['a"bc""', "d"]]


def test_csv_fields_requires_closing_quote_only_for_quoted_fields():
    lines = ['a,5" nail,b', 'a,"open', 'a,"open""', '"' + 'x""' * 100_000 + '"']
    assert evaluate_column_function(csv_fields, lines) == [
        ["a", '5" nail', "b"],
        None,
        None,
        ['x"' * 100_000],
    ]
