"""Find and replace text spans within a row, using only Spark built-in functions.

Offsets are zero-based code point positions with exclusive ends. Cost is roughly linear in text length, regardless
of the number of spans. Values are bound with ``let`` because Spark re-evaluates them on every use inside a lambda.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.values import evaluate_once as let

CONTEXT_CHARS = 48

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(x, F.get(acc, i - stride))
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1))), array, scan_step
        )

    return let(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value, before, after)``, or null if there are none.

    ``before`` and ``after`` hold the context around a match and never extend into an adjacent match.
    """

    def build_match_structs(values: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda ends: build_match_structs(values, gaps, ends),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        ),
    )


def concat_non_null(*arrays: Column) -> Column:
    """Concatenate arrays, skipping any array that is null."""
    return F.flatten(F.array_compact(F.array(*arrays)))


def drop_nested_spans(
    spans: Column, keep: Callable[[Column], Column] = lambda span: F.lit(False)
) -> Column:
    """Drop spans contained in an earlier span, unless they satisfy ``keep``. ``spans`` must be sorted by start."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: (i == 0)
            | (span["end"] > F.get(max_ends, i - 1))
            | keep(span),
        )

    return let(
        spans,
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: filter_spans(sorted_spans, max_ends),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start. A nested span is replaced as part of its enclosing span."""

    def rebuild_text(utf32: Column, outer_spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not have to scan the preceding text. Decoding strips one
        # leading byte order mark, so prepend one to each slice to preserve its content.
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(
                utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            return F.concat(
                slice_text(
                    F.coalesce(F.get(outer_spans, i - 1)["end"], F.lit(0)),
                    span["start"],
                ),
                replacement(span),
            )

        suffix = slice_text(
            F.element_at(outer_spans, -1)["end"],
            (F.octet_length(utf32) / 4).cast("int"),
        )
        return F.concat(
            F.array_join(F.transform(outer_spans, build_segment), ""), suffix
        )

    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    replaced = let(
        utf32_text,
        lambda utf32: let(
            drop_nested_spans(spans),
            lambda outer_spans: rebuild_text(utf32, outer_spans),
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
