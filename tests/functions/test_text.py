"""Tests for text and URL functions. All inputs are synthetic, and many are intentionally malformed."""

import sys
import unicodedata

from pyspark.sql import functions as F

from signalmill.functions import text, urls
from signalmill.functions.arrays import ngrams
from signalmill.functions.html import page_links
from tests.compare import collect_column, get_executed_plan


def test_markup_is_stripped_and_decoded_once(check):
    check(
        text.strip_markup,
        {
            "a<b>c</b><!-- d -->": "a c  ",
            "1 < 2 &amp;lt; &lt;i&gt;": "1 < 2 &lt; <i>",
            None: None,
        },
    )


def test_ascii_fold_matches_nfkd_for_every_code_point(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    lines = [
        "",
        *(
            "|".join(characters[start : start + 500])
            for start in range(0, len(characters), 500)
        ),
    ]
    expected = [
        unicodedata.normalize("NFKD", line).encode("ascii", "ignore").decode()
        for line in lines
    ]
    df = spark.createDataFrame([(line,) for line in (None, *lines)], "line string")
    assert collect_column(df, text.ascii_fold(F.col("line"))) == [None, *expected]


def test_cleaning_and_link_extraction_use_no_python_udfs(spark):
    value = F.col("id").cast("string")
    assert "Python" not in get_executed_plan(
        spark.range(1).select(text.clean_text(value), page_links(value))
    )


def test_cleaning_modes(apply):
    raw_texts = [
        "\N{LATIN SMALL LIGATURE FI}n\N{LATIN SMALL LETTER E WITH ACUTE}!\tIt's 42, B2B: http://x.example \x0bend"
    ]
    assert apply(text.clean_text, raw_texts) == ["fine its 42 b2b end"]
    assert apply(
        lambda value: text.clean_text(value, keep_numbers=False), raw_texts
    ) == ["fine its b2b end"]
    assert apply(
        lambda value: text.clean_text(value, keep_punctuation=True), raw_texts
    ) == ["fine! it's 42, b2b: end"]


def test_extracts_only_whole_alphabetic_tokens(check):
    check(
        lambda value: text.extract_alpha_tokens(value, 3, 5),
        {"an one b2b don't toolong two-way": ["one", "two", "way"]},
    )


def test_unicode_whitespace(check):
    whitespace_text = " A\N{NO-BREAK SPACE}\N{EM SPACE}b\n"
    check(text.normal_form, {whitespace_text: "a b", "\N{IDEOGRAPHIC SPACE}": ""})
    check(text.word_count, {whitespace_text: 2, " ": 0})
    check(
        text.is_blank,
        {whitespace_text: False, "\N{NO-BREAK SPACE}": True, "": True, None: True},
    )


def test_ngrams(apply):
    actual = apply(
        lambda words: ngrams(words, 3),
        [["a", "b", "c"], ["a"], [], None],
        "array<string>",
    )
    assert actual == [["a", "b", "c", "a b", "b c", "a b c"], ["a"], [], None]


def test_url_validation(check):
    valid = [
        "HTTPS://a-b.example.",
        "ftp://localhost:21/",
        "http://10.0.0.1?q",
        "http://" + "a." * 20_000 + "example",
    ]
    invalid = [
        "http://example",
        "http://-a.example",
        "http://a.example/ b",
        "http://a.example\n",
        "a.example",
        None,
    ]
    check(urls.is_valid_url, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))
