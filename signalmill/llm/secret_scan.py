"""Detect and redact credentials, using a trigram index to skip most regex evaluations.

The index is partitioned by document, like a search engine's segments. Each task indexes the texts it reads,
intersects the posting lists for a rule's query and runs the rule only on those candidates. Posting lists and
texts are co-located, so no shuffle is needed. A rule without required trigrams runs on every text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from signalmill.llm.texts import map_texts
from signalmill.llm.trigrams import TrigramIndex, build_trigram_query

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A Python regex that captures a secret in ``group``, using ASCII-only character classes and case folding.

    Matches are leftmost and non-overlapping. Secrets shorter than ``min_length`` are filtered out after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(
        self, text: str, whole_matches: bool = False
    ) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span(0 if whole_matches else self.group)


# Credential assignments, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Additional credential types with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=]*-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}"),
    SecretRule("json_web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Scans texts for secrets, prefiltering candidates with each rule's trigram query."""

    def __init__(self, rules: Sequence[SecretRule]):
        self._rules = [(rule, build_trigram_query(rule.pattern)) for rule in rules]
        self._trigrams = sorted(
            set().union(*(query.trigrams() for _, query in self._rules))
        )

    def scan(
        self, texts: pa.StringArray, whole_matches: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans of each text's secrets, or of the full matches if ``whole_matches``."""
        index = TrigramIndex(texts, self._trigrams)
        spans_by_row = [[] for _ in range(len(texts))]
        for rule, query in self._rules:
            for row in index.search(query).tolist():
                spans_by_row[row] += [
                    (rule.kind, *span)
                    for span in rule.spans(texts[row].as_py(), whole_matches)
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def find_secret_spans(
    text: Column,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    whole_matches: bool = False,
) -> Column:
    """Scan the full text and return its secrets as an array of (``kind``, ``start``, ``end``) spans.

    Offsets are 0-based code points and ``end`` is exclusive. Spans are sorted by start, then by rule order;
    spans from different rules may overlap. Null or empty text has no spans. Rows are scanned independently:
    duplicates are preserved, empty input produces empty output, and other columns are ignored.

    With ``whole_matches``, each span covers the full regex match, including context such as ``password=``.
    """
    scanner = SecretScanner(rules)
    return map_texts(
        text,
        lambda texts: pa.array(scanner.scan(texts, whole_matches), _SPANS_ARROW_TYPE),
        _SPANS_DDL,
    )


def redact_secrets(
    text: Column, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "[REDACTED]"
) -> Column:
    """Replace each secret with ``mask``, merging overlapping spans. Nulls and texts without secrets are unchanged."""
    scanner = SecretScanner(rules)

    def redact_batch(texts: pa.StringArray) -> pa.Array:
        scanned = zip(texts, scanner.scan(texts))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in scanned
            ],
            pa.string(),
        )

    return F.coalesce(map_texts(text, redact_batch, "string"), text)


def _mask_spans(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    unmasked_parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]])
