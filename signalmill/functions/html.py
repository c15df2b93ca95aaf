"""Extract the title, body text, timestamp and links from HTML pages."""

import json
from collections import Counter
from contextlib import suppress
from html.entities import html5
from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalmill.functions.batches import map_values

# HTML elements that have no content and no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Patterns for a quoted or unquoted attribute value, and for a tag's attributes up to its closing bracket.
_ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_TAG_ATTRIBUTES_PATTERN = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE_PATTERN})*+"

# Comments, scripts, styles and other tags are matched only to skip them. Group 2 captures an <a> tag's attributes.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])|\z)"
    rf"|a(?=[\s/])({_TAG_ATTRIBUTES_PATTERN})>|[a-z]{_TAG_ATTRIBUTES_PATTERN})"
)
_HREF_PATTERN = rf"(?is)\A(?:[\s/]++|(?!href\s*=)[^\s/=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE_PATTERN})?+)*+href\s*+=\s*+({_ATTRIBUTE_VALUE_PATTERN})"
_NUMERIC_REFERENCE_PATTERN = r"&#(?:\d{1,8}|[xX]\p{XDigit}{1,8});?"


def page_article(html: Column) -> Column:
    """Parse a page into a struct of ``title`` (first <h1>), ``body`` (all paragraphs) and ``time`` (first <time>)."""
    return map_values(
        html,
        lambda page: _PageParser(page).article(),
        "struct<title:string,body:string,time:string>",
    )


def page_links(html: Column) -> Column:
    """Return the entity-decoded href of every <a> element outside comments, scripts and styles."""

    def extract_href(attributes: Column) -> Column:
        value = F.regexp_extract(attributes, _HREF_PATTERN, 1)
        return decode_entities(
            F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")
        )

    anchor_attributes = F.array_remove(
        F.regexp_extract_all(html, F.lit(_MARKUP_PATTERN), 2), ""
    )
    return F.array_remove(F.transform(anchor_attributes, extract_href), "")


def decode_entities(text: Column) -> Column:
    """Decode numeric character references and semicolon-terminated named entities. Unknown names are left as is."""
    entities = {
        f"&{name}": html5[name] for name in sorted(html5, key=len) if name.endswith(";")
    }
    entity_map = F.from_json(F.lit(json.dumps(entities)), "map<string,string>")

    def decode_token(token: Column) -> Column:
        digits = F.btrim(token, F.lit("&#xX;"))
        code = (
            F.when(token.ilike("&#x%"), F.conv(digits, 16, 10))
            .otherwise(digits)
            .try_cast("bigint")
        )
        valid_code = F.when(
            code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF), code
        ).otherwise(0xFFFD)
        return (
            F.when(
                token.rlike(rf"\A{_NUMERIC_REFERENCE_PATTERN}\z"),
                F.decode(F.unhex(F.lpad(F.hex(valid_code), 8, "0")), "UTF-32"),
            )
            .when(
                token.startswith("&") & token.endswith(";"),
                F.coalesce(F.try_element_at(entity_map, token), token),
            )
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf"[^&]++|{_NUMERIC_REFERENCE_PATTERN}|&\w++;|&"), 0
    )
    return F.array_join(F.transform(tokens, decode_token), "")


class _PageParser(HTMLParser):
    """Single-pass article parser that tracks tag nesting, which a regular expression cannot do."""

    def __init__(self, html: str):
        super().__init__()
        self._texts: dict[str, list[list[str]]] = {"h1": [], "p": [], "time": []}
        self._machine_time: str | None = None
        self._stack: list[str] = []
        self._open: Counter[str] = Counter()
        self._piece: list[str] = []
        # HTMLParser raises on some malformed declarations; keep whatever was parsed before the error.
        with suppress(AssertionError, ValueError):
            self.feed(html)
            self.close()
        self._end_piece()

    def article(self) -> dict[str, str | None]:
        titles, paragraphs, times = (
            ["".join(parts) for parts in elements] for elements in self._texts.values()
        )
        return {
            "title": titles[0] if titles else None,
            "body": " ".join(filter(None, paragraphs)),
            "time": self._machine_time or (times[0] if times else None),
        }

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_piece()
        if tag == "p":
            self.handle_endtag("p")
        elif tag == "time" and not self._texts["time"]:
            self._machine_time = dict(attrs).get("datetime")
        if tag in self._texts and not self._open[tag]:
            self._texts[tag].append([])
        if tag not in VOID_ELEMENTS:
            self._stack.append(tag)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end_piece()
        while self._open[tag]:
            closed_tag = self._stack.pop()
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_comment(self, data: str) -> None:
        self._end_piece()

    def handle_data(self, data: str) -> None:
        self._piece.append(data)

    def _end_piece(self) -> None:
        text = "".join(self._piece).strip()
        self._piece.clear()
        if text and not (self._open["script"] or self._open["style"]):
            for tag, elements in self._texts.items():
                if self._open[tag]:
                    elements[-1].append(text)
