"""Text cleaning, normalization and tokenization."""

import json
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for markup tags, links and numbers, plus the punctuation preserved in titles.
TAG_PATTERN = r"<[A-Za-z/!][^>]*>"
LINK_PATTERN = r"http\S+|www[^\n]\S+"
NUMBER_PATTERN = r"\b\d+\b"
SENTENCE_PUNCTUATION = r".,!?;:'\-"

# Decode &amp; last to avoid double decoding.
ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}

# For use inside a regex character class. Java matches an explicit character list with one table lookup,
# which is up to ten times faster than a class made of several ranges.
LOWER_ALPHANUMERIC = string.ascii_lowercase + string.digits

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Maps each character to the ASCII part of its NFKD decomposition. None exist beyond the first two Unicode planes.
_ASCII_FOLD_MAP = {
    character: folded
    for character in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000)))
    if (
        folded := unicodedata.normalize("NFKD", character)
        .encode("ascii", "ignore")
        .decode()
    )
}
_PAGE_BITS = 8


def strip_markup(text: Column) -> Column:
    """Replace each tag with a space and decode common HTML entities."""
    text = F.regexp_replace(text, TAG_PATTERN, " ")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def ascii_fold(text: Column) -> Column:
    """Decompose accents, ligatures and full-width letters (NFKD), then drop the remaining non-ASCII characters.

    ASCII runs pass through unchanged. Other characters are looked up by code point in a constant table.
    """
    pages = F.from_json(
        F.lit(json.dumps(_build_ascii_fold_pages(), separators=",:")),
        "array<array<string>>",
    )

    def fold_segment(segment: Column) -> Column:
        code_point = F.ascii(segment)
        replacement = F.get(
            F.get(pages, F.shiftright(code_point, _PAGE_BITS)),
            code_point % (1 << _PAGE_BITS),
        )
        return F.when(code_point < 0x80, segment).otherwise(replacement)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(r"(?s)[\x00-\x7F]++|."), 0), fold_segment
        ),
        "",
    )


def clean_text(
    text: Column, keep_numbers: bool = True, keep_punctuation: bool = False
) -> Column:
    """Normalize text to lowercase ASCII, remove links and symbols, and collapse whitespace."""
    text = F.regexp_replace(ascii_fold(text), LINK_PATTERN, "")
    if not keep_numbers:
        text = F.regexp_replace(text, NUMBER_PATTERN, "")
    punctuation = SENTENCE_PUNCTUATION if keep_punctuation else ""
    return collapse_spaces(
        F.regexp_replace(
            F.lower(text),
            f"[^{LOWER_ALPHANUMERIC}{string.whitespace}{punctuation}]+",
            "",
        )
    )


def collapse_spaces(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


def extract_alpha_tokens(
    cleaned_text: Column, min_length: int, max_length: int
) -> Column:
    """Extract alphabetic tokens of ``min_length`` to ``max_length`` characters from cleaned text."""
    token_char = f"[{LOWER_ALPHANUMERIC}']"
    pattern = f"(?<!{token_char})[a-z]{{{min_length},{max_length}}}+(?!{token_char})"
    return F.regexp_extract_all(cleaned_text, F.lit(pattern), 0)


def normal_form(text: Column) -> Column:
    """Normalize case and whitespace for text comparison."""
    return F.trim(F.regexp_replace(F.lower(text), f"[{_WHITESPACE_PATTERN}]+", " "))


def word_count(text: Column) -> Column:
    """Count the tokens separated by Unicode whitespace."""
    return F.regexp_count(text, F.lit(f"[^{_WHITESPACE_PATTERN}]+"))


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(f"[^{_WHITESPACE_PATTERN}]")


def _build_ascii_fold_pages() -> list[list[str]]:
    """Build the ASCII folding lookup table, indexed by code point page and offset. Pages have no trailing padding."""
    pages = [[] for _ in range((ord(max(_ASCII_FOLD_MAP)) >> _PAGE_BITS) + 1)]
    for character, replacement in _ASCII_FOLD_MAP.items():
        page_idx, offset = divmod(ord(character), 1 << _PAGE_BITS)
        pages[page_idx] += [""] * (offset - len(pages[page_idx])) + [replacement]
    return pages
