"""Column expressions on arrays of spans: structs of ``kind``, ``start`` and ``end`` in code points, end exclusive."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 512
_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the cumulative results of ``combine`` over an integer array.

    Appending copies the array, so long results are built in chunks.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan(array: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            chunk = F.aggregate(
                F.slice(array, start, _CHUNK_SIZE),
                F.array(F.element_at(acc, -1)),
                append,
            )
            return F.concat(acc, F.slice(chunk, 2, _CHUNK_SIZE))

        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_CHUNK_SIZE)
        )
        return F.aggregate(chunk_starts, F.array(F.lit(0)), append_chunk)

    return let(values, scan)


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``[KIND]`` placeholder.

    Spans must be sorted by start. Overlapping spans share one placeholder.
    """

    def build_text(span_array: Column, utf32: Column, max_ends: Column) -> Column:
        # UTF-32 allows constant-time indexing, whereas UTF-8 would be scanned from the start for every span.
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32, start * _CODE_POINT_BYTES + 1, (end - start) * _CODE_POINT_BYTES
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= max_ends[index],
                F.concat(slice_text(max_ends[index], span.start), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(span_array, build_segment), ""), suffix
        )

    def apply_mask(span_array: Column) -> Column:
        max_ends = prefix_scan(span_array["end"], F.greatest)
        masked = let(
            F.encode(text, "UTF-32"),
            lambda buf: let(max_ends, lambda ends: build_text(span_array, buf, ends)),
        )
        return F.when(F.size(span_array) > 0, masked).otherwise(text)

    return let(spans, apply_mask)
