"""Expressions over array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def ngrams(words: Column, max_n: int) -> Column:
    """Return the unigrams followed by all space-joined n-grams for n from 2 to ``max_n``."""

    def build_ngrams(tokens: Column, n: int) -> Column:
        start_tokens = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - (n - 1), F.lit(0))
        )
        return F.transform(
            start_tokens,
            lambda token, i: F.concat_ws(
                " ", token, *(tokens[i + offset] for offset in range(1, n))
            ),
        )

    return bind_once(
        words,
        lambda tokens: F.concat(
            tokens, *(build_ngrams(tokens, n) for n in range(2, max_n + 1))
        ),
    )


def softmax(margins: Column) -> Column:
    """Convert margins to probabilities using a numerically stable softmax."""

    def normalize(exps: Column) -> Column:
        exp_sum = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
        return bind_once(exp_sum, lambda total: F.transform(exps, lambda x: x / total))

    shifted_exps = bind_once(
        F.array_max(margins),
        lambda max_margin: F.transform(margins, lambda x: F.exp(x - max_margin)),
    )
    return bind_once(shifted_exps, normalize)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def collect_ordered_list(value: Column | str, order_by: Column | str) -> Column:
    """Collect ``value`` into an array sorted by ``order_by``. Use only on groups of bounded size."""
    entries = F.named_struct(F.lit("order"), order_by, F.lit("value"), value)
    return F.sort_array(F.collect_list(entries))["value"]
