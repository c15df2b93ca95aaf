"""Format conversations as delimited text with a loss mask, and parse that text back into turns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.arrays import bind_once
from signalmill.llm.texts import sanitize_text


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    These delimiters and the ``reserved`` strings are control strings. A control string inside a role or text is
    escaped by inserting a backslash after its first character, even if backslashes are already there. This
    prevents text from injecting a turn, is exactly reversible, and leaves all other text unchanged.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and an opener only as its first"
            )
        if any(
            control.startswith(other) for control, other in permutations(controls, 2)
        ):
            raise ValueError("No control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener_pattern(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener_pattern() + r"\\", "$1")

    def format(
        self,
        turns: DataFrame,
        keys: Sequence[str],
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate turns (unique ``position``, ``role``, ``text``) into one row per conversation, grouped by ``keys``.

        The result has ``formatted`` and ``loss_spans``: the (``start``, ``end``) of each text from the trained role,
        as zero-based, end-exclusive code point offsets. A null role or text is treated as empty, and invalid UTF-8
        is replaced with U+FFFD. ``passthrough_cols`` are preserved and must be constant within a conversation.
        """
        role, text = (sanitize_text(F.col(column)) for column in ("role", "text"))
        escaped = turns.select(
            *keys,
            *passthrough_cols,
            "position",
            role.alias("role"),
            self.escape(text).alias("text"),
        )
        parts = (
            F.lit(self.turn_start),
            self.escape(F.col("role")),
            F.lit(self.text_start),
            "text",
            F.lit(self.turn_end),
        )
        end = F.sum(F.length("turn")).over(
            Window.partitionBy(*keys).orderBy("position")
        ) - len(self.turn_end)
        span = F.struct(
            (end - F.length("text")).cast("int").alias("start"),
            end.cast("int").alias("end"),
        )
        sorted_turns = F.sort_array(
            F.collect_list(F.struct("position", "turn", "span"))
        )
        return (
            escaped.withColumn("turn", F.concat(*parts))
            .withColumn("span", F.when(F.col("role") == self.trained_role, span))
            .groupBy(*keys)
            .agg(
                *(F.first(column).alias(column) for column in passthrough_cols),
                sorted_turns.alias("turns"),
            )
            .withColumns(
                {
                    "formatted": F.array_join("turns.turn", ""),
                    "loss_spans": F.array_compact("turns.span"),
                }
            )
            .drop("turns")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of unescaped (``role``, ``text``) structs."""
        chunks = F.split(formatted, _quote_regex(self.turn_start))

        def parse_turn(chunk: Column) -> Column:
            content = F.substring_index(chunk, self.turn_end, 1)
            role, text = (
                F.split_part(content, F.lit(self.text_start), F.lit(part))
                for part in (1, 2)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(F.filter(chunks, lambda _, index: index > 0), parse_turn)

    def loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each loss span, in time linear in the conversation length.

        Fixed-width UTF-32 allows slicing by byte offset; UTF-8 would require a scan from the start for each span.
        """

        def extract_span(utf32: Column, span: Column) -> Column:
            # Include the preceding character so that a leading U+FEFF is not treated as a byte order mark.
            span_bytes = utf32.substr(
                4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
            )
            return self.unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

        return bind_once(
            F.encode(formatted, "UTF-32"),
            lambda utf32: F.transform(
                loss_spans, lambda span: extract_span(utf32, span)
            ),
        )

    def _opener_pattern(self) -> str:
        """Group 1 is the first character of a control string, whether or not backslashes follow it."""
        first_chars = "".join(sorted({control[0] for control in self.controls}))
        suffixes = (
            rf"(?<={_quote_regex(control[0])})\\*+{_quote_regex(control[1:])}"
            for control in self.controls
        )
        return f"([{_quote_regex(first_chars)}])(?={'|'.join(suffixes)})"


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
