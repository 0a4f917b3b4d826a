"""Document fingerprints as invertible Bloom lookup tables (Eppstein et al. 2011).

Each paragraph's digest is added to one cell in each of three rows. A cell stores a count, the XOR
of its digests and the XOR of their checksums. Subtracting the sketches of two versions cancels
their common digests. The difference is decoded by peeling: a pure cell (one with a single digest)
yields that digest, and removing it from its other cells exposes more pure cells. This repeats until
the sketch is empty and all differing paragraphs are known. If decoding fails, both versions are
sketched again with four times as many cells.

Everything is implemented with built-in column expressions, so comparisons need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    forall,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tabloom.functions.columns import ColumnLike, as_column
from tabloom.llm.documents import text_or_empty

SKETCH_ROWS = 3
FINGERPRINT_WIDTH = 8
WIDTH_GROWTH_FACTOR = 4
PIECE_CHARS = 256
_MAX_RETRIES = 12
_MAX_ROUNDS = 32
_CELL_CHARACTERS = 32
_SENTENCE_END = r"(?:[.!?](?=[ \t])|[。！？])"


def fingerprint_documents(
    docs: DataFrame, piece_chars: int | None = PIECE_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_paragraphs`` and a fixed-length ``fingerprint`` string for each row.

    Paragraphs are split as in `paragraph_digests`. Null and empty texts have none, and long texts
    are not truncated. Duplicate rows and rows with a null id each produce a result. Empty input
    returns no rows; other columns are ignored.
    """
    digests_df = docs.select(
        "doc_id", paragraph_digests("text", piece_chars).alias("digests")
    )
    return digests_df.select(
        "doc_id",
        size("digests").alias("n_paragraphs"),
        to_fingerprint(build_sketch(col("digests"))).alias("fingerprint"),
    )


def compare_versions(
    docs: DataFrame, *version_cols: str, piece_chars: int | None = PIECE_CHARS
) -> DataFrame:
    """Compare each row's ``text`` with its other versions in `version_cols`.

    Each of these columns is replaced by a struct containing its ``fingerprint``. Version structs
    also contain the digests ``removed`` from and ``added`` to the text, the number of decoding
    ``attempts``, and ``likeness``, the Jaccard similarity of the two paragraph sets.

    Paragraphs are split as in `paragraph_digests`. Null and empty texts have none, and two such
    texts have a similarity of 1. Texts are not truncated. Duplicate rows and rows with a null id
    each produce a result. Empty input returns no rows; other columns pass through.
    """
    col_indices = {name: index for index, name in enumerate(["text", *version_cols])}
    digests = (
        paragraph_digests(name, piece_chars).alias(f"d{i}")
        for name, i in col_indices.items()
    )
    sketches_df = docs.select(struct("*").alias("row"), *digests).withColumns(
        {f"s{i}": build_sketch(col(f"d{i}")) for i in col_indices.values()}
    )
    results = {"text": struct(to_fingerprint("s0").alias("fingerprint"))}
    for name in version_cols:
        input_cols = "d0", "s0", f"d{col_indices[name]}", f"s{col_indices[name]}"
        results[name] = _reconcile(*map(col, input_cols))
    row = col("row")
    return sketches_df.select(
        *(results.get(name, row[name]).alias(name) for name in docs.columns)
    )


def paragraph_digests(
    text: ColumnLike, piece_chars: int | None = PIECE_CHARS
) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs (its trimmed, non-blank lines).

    Extracted pages often lose their line breaks, so a one-word edit would mark the whole page as
    changed. To avoid this, paragraphs are also split at the first sentence boundary after
    `piece_chars` characters, unless it is None. Fingerprints are only comparable if they were built
    with the same value.
    """
    sentence_pattern = (
        rf"[^\n]{{{piece_chars - 1},}}?{_SENTENCE_END}|" if piece_chars else ""
    )
    paragraph_pattern = rf"([^ \t\r\n](?:{sentence_pattern}[^\n]*))"
    paragraphs = regexp_extract_all(text_or_empty(text), lit(paragraph_pattern))
    return array_distinct(
        transform(paragraphs, lambda x: xxhash64(btrim(x, lit(" \t\r"))))
    )


def build_sketch(digests: Column, width: Column | int = FINGERPRINT_WIDTH) -> Column:
    """Build a sketch from a set of digests, with `SKETCH_ROWS` rows of `width` cells."""
    entries = transform(
        digests, lambda digest: _cell(lit(1), digest, _checksum(digest))
    )
    return _sketch_from_entries(entries, lit(width))


def subtract_sketches(left: Column, right: Column) -> Column:
    """Subtract two sketches of equal width. Digests found only in `right` count as negative."""
    return zip_with(left, right, lambda a, b: _combine_cells(a, b, -1))


def decode_difference(
    difference: Column, width: Column | int = FINGERPRINT_WIDTH
) -> Column:
    """Decode a difference sketch into ``removed`` and ``added`` digests and a ``complete`` flag."""

    def build_state(cells: Column, decoded: Column) -> Column:
        return _let(
            cells,
            lambda cells: struct(
                cells.alias("cells"),
                array_distinct(F.filter(cells, _is_pure)).alias("pure"),
                decoded.alias("found"),
            ),
        )

    def peel_once(state: Column, _: Column) -> Column:
        remaining = subtract_sketches(
            state.cells, _sketch_from_entries(state.pure, lit(width))
        )
        next_state = build_state(remaining, concat(state.found, state.pure))
        return when(size(state.pure) == 0, state).otherwise(next_state)

    def build_result(state: Column) -> Column:
        return struct(
            forall(state.cells, lambda cell: (cell.n == 0) & (cell.digest == 0)).alias(
                "complete"
            ),
            F.filter(state.found, lambda cell: cell.n > 0).digest.alias("removed"),
            F.filter(state.found, lambda cell: cell.n < 0).digest.alias("added"),
        )

    empty_array = F.slice(array(_empty_cell()), 1, 0)
    return aggregate(
        _one_based_sequence(_MAX_ROUNDS),
        build_state(difference, empty_array),
        peel_once,
        build_result,
    )


def to_fingerprint(cells: ColumnLike) -> Column:
    """Encode a sketch as a hexadecimal string."""

    def encode_cell(cell: Column) -> Column:
        fields = (cell.n, 8), (cell.digest, 16), (cell.check, 8)
        return concat(*(lpad(F.hex(value), digits, "0") for value, digits in fields))

    return array_join(transform(as_column(cells), encode_cell), "")


def from_fingerprint(fingerprint: ColumnLike) -> Column:
    """Parse `to_fingerprint` output into a sketch, to compare stored versions without the texts."""

    def parse_cell(hex_cell: Column) -> Column:
        count, digest, checksum = (
            conv(hex_cell.substr(start, digits), 16, -10).cast("bigint")
            for start, digits in ((1, 8), (9, 16), (25, 8))
        )
        return _cell(count.cast("int"), digest, checksum)

    hex_cells = regexp_extract_all(
        as_column(fingerprint), lit(f"(.{{{_CELL_CHARACTERS}}})")
    )
    return transform(hex_cells, parse_cell)


def _reconcile(
    left_digests: Column,
    left_sketch: Column,
    right_digests: Column,
    right_sketch: Column,
) -> Column:
    """Decode the difference of two sketches, retrying with wider ones up to `_MAX_RETRIES` times."""

    def try_decode(
        attempt_number: Column, difference: Column, width: Column | int
    ) -> Column:
        return struct(
            attempt_number.alias("number"),
            decode_difference(difference, width).alias("peeled"),
        )

    def retry(attempt: Column, n_failures: Column) -> Column:
        def decode_at_width(width: Column) -> Column:
            difference = subtract_sketches(
                build_sketch(left_digests, width), build_sketch(right_digests, width)
            )
            return try_decode(n_failures + 1, difference, width)

        width = (FINGERPRINT_WIDTH * F.pow(WIDTH_GROWTH_FACTOR, n_failures)).cast("int")
        return when(attempt.peeled.complete, attempt).otherwise(
            _let(width, decode_at_width)
        )

    def build_result(attempt: Column) -> Column:
        n_shared = size(left_digests) - size(attempt.peeled.removed)
        similarity = try_divide(
            n_shared, size(left_digests) + size(attempt.peeled.added)
        )
        return struct(
            to_fingerprint(right_sketch).alias("fingerprint"),
            when(attempt.peeled.complete, coalesce(similarity, lit(1.0))).alias(
                "likeness"
            ),
            sort_array(attempt.peeled.removed).alias("removed"),
            sort_array(attempt.peeled.added).alias("added"),
            attempt.number.alias("attempts"),
        )

    first_attempt = try_decode(
        lit(1), subtract_sketches(left_sketch, right_sketch), FINGERPRINT_WIDTH
    )
    return aggregate(
        _one_based_sequence(_MAX_RETRIES), first_attempt, retry, build_result
    )


def _sketch_from_entries(entries: Column, width: Column) -> Column:
    """Build a sketch by adding each entry to the cell it hashes to in every row.

    Each assignment is packed into a sort key, with the cell index in the high 32 bits and the
    entry's one-based position in the low 32. The keys are sorted together with one marker per cell,
    and each cell aggregates the entries up to the next marker. This takes ``O(n log n)`` time
    instead of ``O(paragraphs * cells)``.
    """

    def build_keys(entry: Column, position: Column) -> Column:
        hashes = (xxhash64(entry.digest, width + row) for row in range(SKETCH_ROWS))
        cell_indices = (
            row * width + pmod(value, width) for row, value in enumerate(hashes)
        )
        return array(
            *(shiftleft(cell_index, 32) + position + 1 for cell_index in cell_indices)
        )

    def aggregate_cells(entries: Column, keys: Column, starts: Column) -> Column:
        def add_entry(acc: Column, i: Column) -> Column:
            position = (keys[i].bitwiseAND(2**32 - 1) - 1).cast("int")
            return _combine_cells(acc, entries[position], 1)

        def aggregate_cell(cell_index: Column) -> Column:
            first = starts[cell_index] + 1
            last = starts[cell_index + 1] - 1
            total = aggregate(sequence(first, last), _empty_cell(), add_entry)
            return when(first > last, _empty_cell()).otherwise(total)

        return transform(sequence(lit(0), SKETCH_ROWS * width - 1), aggregate_cell)

    def find_markers(keys: Column) -> Column:
        indices = sequence(lit(0), size(keys) - 1)
        return F.filter(indices, lambda i: keys[i].bitwiseAND(2**32 - 1) == 0)

    def build_sorted_keys(entries: Column) -> Column:
        markers = sequence(
            lit(0), shiftleft((SKETCH_ROWS * width).cast("bigint"), 32), lit(2**32)
        )
        return sort_array(concat(markers, flatten(transform(entries, build_keys))))

    return _let(
        entries,
        lambda entries: _let(
            build_sorted_keys(entries),
            lambda keys: _let(
                find_markers(keys),
                lambda starts: aggregate_cells(entries, keys, starts),
            ),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), body)[0]


def _one_based_sequence(stop: int) -> Column:
    return sequence(lit(1), lit(stop))


def _cell(count: Column, digest: Column, checksum: Column) -> Column:
    return struct(count.alias("n"), digest.alias("digest"), checksum.alias("check"))


def _empty_cell() -> Column:
    return _cell(lit(0), lit(0).cast("bigint"), lit(0).cast("bigint"))


def _combine_cells(a: Column, b: Column, sign: int) -> Column:
    count = a.n + b.n if sign > 0 else a.n - b.n
    return _cell(count, a.digest.bitwiseXOR(b.digest), a.check.bitwiseXOR(b.check))


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _is_pure(cell: Column) -> Column:
    return (F.abs(cell.n) == 1) & (cell.check == _checksum(cell.digest))
