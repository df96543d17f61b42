"""Column expressions to find, format and replace text spans in the JVM without a shuffle.

A span is a struct of `kind`, `start`, `end` and `value`. Offsets are zero-based code point
indices, and the end is exclusive.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulens.llm.columns import let, running


def span(kind: Column | str, start: Column, end: Column, value: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        start.alias("start"),
        end.alias("end"),
        value.alias("value"),
    )


def find(text: Column, pattern: str, kind: str) -> Column:
    """Return leftmost non-overlapping match spans. `pattern` must not match the empty string."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        match_spans = F.zip_with(
            matches,
            ends,
            lambda match, end: span(kind, end - F.length(match), end, match),
        )
        return F.when(F.size(matches) > 0, match_spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def filter_by_value(spans: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the spans whose value satisfies `predicate`."""
    return F.filter(spans, lambda s: predicate(s["value"]))


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""
    keyed_spans = F.transform(
        spans, lambda s, i: F.struct(s["start"], i, s.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"]


def drop_span_values(spans: Column) -> Column:
    """Keep only `kind`, `start` and `end`, so reports do not leak sensitive values."""
    fields = ("kind", "start", "end")
    return F.transform(
        spans, lambda s: F.struct(*(s[name].alias(name) for name in fields))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def replace(
    text: Column, spans: Column, replacement_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span with `replacement_fn(span)`, merging overlapping spans into the first."""

    def rebuild_text(
        sorted_spans: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        # UTF-32 uses four bytes per code point, so slicing needs no scan however long the text is.
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def build_segment(s: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, s["start"]), replacement_fn(s))
            return F.when(s["start"] >= prev_end, segment)

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        replaced_text = let(
            running(sorted_spans["end"], F.greatest),
            lambda max_ends: let(
                F.encode(text, "UTF-32"),
                lambda encoded: rebuild_text(sorted_spans, max_ends, encoded),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, replaced_text).otherwise(text)

    return let(sort_by_start(spans), apply_replacements)
