"""Text spans as arrays of (kind, start, end), using only built-in functions. Offsets are 0-based, in code points.

Every operation is at most O(n log n) for n matches, so there is no limit on the number of matches per text.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda references it for every array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as (start, end, value). The pattern must not match "".

    Offsets are derived from the lengths of the matches and of the gaps between them.
    """

    def add_offsets(matches: Column, gaps: Column) -> Column:
        def build_match(value: Column, index: Column, ends: Column) -> Column:
            return F.struct(
                (ends[index] - F.length(value)).alias("start"),
                ends[index].alias("end"),
                value.alias("value"),
            )

        lengths = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return bind_once(
            _prefix_scan(lengths, operator.add),
            lambda ends: F.transform(matches, lambda v, i: build_match(v, i, ends)),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: bind_once(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: add_offsets(matches, gaps),
        ),
    )


def with_context(text: Column, spans: Column) -> Column:
    """Add a `context` field to each span with the text just before and after it, which may include other spans."""

    def add_context(span: Column, utf32: Column) -> Column:
        before = _substring_utf32(
            utf32, F.greatest(span["start"] - CONTEXT_BEFORE, F.lit(0)), span["start"]
        )
        after = _substring_utf32(utf32, span["end"], span["end"] + CONTEXT_AFTER)
        return span.withField("context", F.concat_ws(" ", before, after))

    def add_context_to_all(bound_spans: Column) -> Column:
        encoded_text = F.when(F.size(bound_spans) > 0, _encode_utf32(text))
        return bind_once(
            encoded_text,
            lambda utf32: F.transform(
                bound_spans, lambda span: add_context(span, utf32)
            ),
        )

    return bind_once(spans, add_context_to_all)


def merge_sorted_spans(*span_lists: Column) -> Column:
    """Merge span lists into one array sorted by start offset. Ties keep their input order."""
    indexed_spans = F.transform(
        F.concat(*span_lists),
        lambda span, index: F.struct(
            span["start"].alias("start"), index.alias("index"), span.alias("span")
        ),
    )
    return F.sort_array(indexed_spans)["span"]


def with_max_prior_end(spans: Column) -> Column:
    """Pair each of the sorted spans with `reach`, the maximum end offset of the preceding spans."""

    def zip_with_max_ends(bound: Column, max_ends: Column) -> Column:
        return F.transform(
            bound,
            lambda span, index: F.struct(
                span.alias("span"), max_ends[index].alias("reach")
            ),
        )

    return bind_once(
        spans,
        lambda bound: bind_once(
            _prefix_scan(F.array_prepend(bound["end"], 0), F.greatest),
            lambda ends: zip_with_max_ends(bound, ends),
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of kind:start:end entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with [KIND]. Overlapping spans share the first span's placeholder."""

    def replace_spans(utf32: Column) -> Column:
        def redact_segment(item: Column) -> Column:
            span, max_prior_end = item["span"], item["reach"]
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_prior_end,
                F.concat(
                    _substring_utf32(utf32, max_prior_end, span["start"]), placeholder
                ),
            )

        suffix = _substring_utf32(utf32, F.array_max(spans["end"]), F.length(text))
        return F.concat(
            F.array_join(F.transform(with_max_prior_end(spans), redact_segment), ""),
            suffix,
        )

    return F.when(
        F.size(spans) > 0, bind_once(_encode_utf32(text), replace_spans)
    ).otherwise(text)


def _encode_utf32(text: Column) -> Column:
    """Encode as UTF-32 for constant-time indexing. UTF-8 would need a scan from the start for every span."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def _substring_utf32(utf32: Column, start: Column, end: Column) -> Column:
    # Prepend a byte-order mark (BOM) so the decoder doesn't mistake a U+FEFF in the text for one.
    with_bom = F.concat(
        F.lit(b"\x00\x00\xfe\xff"), F.substring(utf32, 4 * start + 1, 4 * (end - start))
    )
    return F.decode(with_bom, "UTF-32")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative values using the Hillis-Steele algorithm."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return bind_once(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v) + 1).cast("int")), v, scan_step
        ),
    )
