"""Test column expressions and row-wise operators."""

import sys

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from assaygrid.catalog import COOKING_METHODS
from assaygrid.functions import labels, numbers, text, vectors
from assaygrid.operators.columns import (
    cast_strictly,
    move_columns_to_end,
    rename_columns,
    with_group_sums,
)
from assaygrid.sources.tables import create_local_df
from tests.support import INF, NAN, collect_sorted


@pytest.fixture
def apply(spark):
    def evaluate(function, values, ddl_type="string"):
        df = create_local_df(spark, [(value,) for value in values], f"value {ddl_type}")
        return [result for (result,) in df.select(function(col("value"))).collect()]

    return evaluate


def test_strip_text_matches_python_for_all_whitespace(apply):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    samples = [
        f"{pad}a{pad}b{pad}"
        for pad in [*whitespace, "\u200b", "\ufeff", "\u180e", "\0"]
    ]
    assert apply(text.strip_text, [*samples, " \n", None]) == [
        *map(str.strip, samples),
        "",
        "",
    ]


def test_parses_and_validates_numeric_strings(apply):
    amounts = {"5": 5, "5.": 5, "-.5": -0.5, "+1.2E-3": 0.0012}
    non_finite = ["nan", "-NaN", "+inf", "INFINITY", "1e999"]
    malformed = ["", ".", "ND", "<0.01", "1,5"]
    malformed += ["1d", "1f", "0x1p3", "1_000", "１", "1e", "1\n", "ınf"]
    assert apply(numbers.parse_amount, amounts) == list(amounts.values())
    assert set(apply(numbers.parse_amount, non_finite + malformed)) == {None}
    assert all(apply(numbers.is_number, [*amounts, *non_finite]))
    assert not any(apply(numbers.is_number, malformed))


def test_strict_cast_error_includes_column_name(spark):
    df = create_local_df(spark, [("1e3", "nan", "1,5")], "a string, b string, c string")
    assert collect_sorted(cast_strictly(df, ["a", "b"])) == [(1000, None, "1,5")]
    with pytest.raises(SparkRuntimeException, match="Column c holds '1,5'"):
        cast_strictly(df, ["c"]).collect()


def test_group_sums_skip_missing_values_and_preserve_addition_order(spark):
    df = create_local_df(
        spark, [(0.1, 0.2, 0.3), (None, NAN, -INF)], "a double, b double, c double"
    )
    sums_df = with_group_sums(df, {"up": "abc", "down": "cba", "none": ""})
    assert collect_sorted(sums_df, "up", "down", "none") == [
        (0, 0, 0),
        (0.1 + 0.2 + 0.3, 0.3 + 0.2 + 0.1, 0),
    ]


def test_renames_and_reorders_columns(spark):
    df = create_local_df(spark, [(1, 2, 3)], "a int, b int, c int")
    reordered_df = move_columns_to_end(rename_columns(df, {"b": "a", "a": "z"}), ["z"])
    assert list(reordered_df.first().asDict().items()) == [("a", 2), ("c", 3), ("z", 1)]


@pytest.mark.parametrize("value", [1.01, -0.01, NAN, None])
def test_require_between_rejects_out_of_range_and_missing_values(apply, value):
    def check_range(amount):
        return numbers.require_between(amount, 0, 1, "Share")

    assert apply(check_range, [0.0, 1.0], "double") == [0, 1]
    with pytest.raises(SparkRuntimeException, match=r"Share lies outside \[0, 1\]"):
        apply(check_range, [value], "double")


def test_min_max_scale_handles_constant_and_extreme_ranges(apply):
    assert apply(lambda x: numbers.min_max_scale(x, 5, 5), [5.0, None], "double") == [
        0,
        None,
    ]
    extremes = [-1.5e308, 0.0, 1.5e308]
    assert apply(
        lambda x: numbers.min_max_scale(x, *extremes[::2]), extremes, "double"
    ) == [0, 0.5, 1]


def test_extract_label_requires_exact_suffix(apply):
    near_misses = [
        "Egg(raw)",
        "Egg (Raw)",
        "Egg (raw) ",
        "Egg (raw, lean)",
        "Egg (a {method})",
    ]
    names = ["Egg (raw)", " (UHT)", "Beef (lean, boiled)", *near_misses, None]
    exact_labels = apply(
        lambda name: labels.extract_label(name, COOKING_METHODS), names
    )
    qualified_labels = apply(
        lambda name: labels.extract_label(name, COOKING_METHODS, qualified=True), names
    )
    assert exact_labels == ["raw", "UHT", None, *[None] * 6]
    assert qualified_labels == ["raw", "UHT", "boiled", *[None] * 6]


def test_extract_label_returns_first_vocabulary_match(apply):
    assert apply(
        lambda name: labels.extract_label(name, ["a) (b", "b"]), ["x (a) (b)"]
    ) == ["a) (b"]


@pytest.mark.parametrize("qualified", [False, True])
def test_extract_label_preserves_match_order_for_large_vocabulary(apply, qualified):
    vocabulary = [
        "a) (b",
        "b",
        "c",
        "x c",
        "y d",
        "d",
        "",
        "𠮷",
        *(f"m{n}" for n in range(2000)),
    ]
    names = [
        "(a) (b)",
        "x (a) (b)",
        "z (x c)",
        "z (y d)",
        "z ()",
        "z (𠮷)",
        "z (q m1999)",
        "b)",
        "",
    ]
    suffix_formats = (" ({})", " {})")[: 1 + qualified]
    expected = [
        next(
            (
                e
                for e in vocabulary
                if name.endswith(tuple(f.format(e) for f in suffix_formats))
            ),
            None,
        )
        for name in names
    ]
    assert (
        apply(lambda name: labels.extract_label(name, vocabulary, qualified), names)
        == expected
    )


def test_extracts_parenthesised_suffix(apply):
    names = ["a (b)  ", "a()", "a (b (c))", "a (b)\n", "a （b）"]
    assert apply(labels.parenthesised_ending, names) == ["b", "", None, None, None]


def test_tokenises_queries_into_words_and_phrases(apply):
    terms_by_query = {
        'Rice  "Red MEAT" rice': ["rice", "red meat"],
        '"open phrase': ["open", "phrase"],
        '"a b"c d"e f"': ["a b", "c", "de", "f"],
        '"" ': [],
        "a\tb": ["a\tb"],
    }
    assert apply(text.search_terms, terms_by_query) == list(terms_by_query.values())


def test_char_ngrams_do_not_split_surrogate_pairs(apply):
    assert apply(lambda value: text.char_ngrams(value, 2), ["a𠮷\nb", "a"]) == [
        ["a𠮷", "𠮷\n", "\nb"],
        [],
    ]


def test_cosine_distance(apply):
    def distance(vector):
        return vectors.cosine_distance(vector, lit([1.0, 0.0]))

    actual = apply(distance, [[2, 0], [4, 3], [3, 4], [-1, 0], [0, 0]], "array<double>")
    assert actual == pytest.approx([0, 0.2, 0.4, 2, None])
    with pytest.raises(SparkRuntimeException, match="different dimensions"):
        apply(distance, [[1, 0, 0]], "array<double>")


def test_vector_validation_errors(apply):
    samples = [[0, -1], None, [], [1], [1, None], [NAN, 1], [1, -INF], [0, -0.0]]
    actual = apply(
        lambda vector: vectors.vector_validation_error(vector, lit(2)),
        samples,
        "array<double>",
    )
    expected_errors = (
        ["no_vector"] * 2 + ["wrong_dimensions"] + ["not_finite"] * 3 + ["zero_vector"]
    )
    assert actual == [None, *expected_errors]
