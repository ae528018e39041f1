"""Document fingerprints that tell which paragraphs differ, built from column expressions alone.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest goes into one cell of each of three tables, and a cell keeps a count
and the XOR of its digests and of their checksums. Subtracting two sketches cancels the shared
paragraphs. A cell that is left with one digest gives it away, and peeling that digest out frees
further cells. If the peeling gets stuck, the comparison is repeated with wider sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    lit,
    raise_error,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from airloom.llm.expressions import let
from airloom.llm.tables import select_keyed_texts
from airloom.llm.words import WHITE_SPACE

# Cells in each table of a fingerprint: a power of two, here enough for some ten differences.
WIDTH = 8

# A longer paragraph counts as several, so that likeness follows the amount of text.
MAX_PARAGRAPH_CHARS = 256

_NUM_TABLES = 3
_DIGEST_BITS = 60
_CHECKSUM_BITS = 40
_WIDTH_GROWTH_FACTOR = 4
_MAX_WIDTH = 2**28
_MAX_PASSES = 32

# The two low bits of a change say what to do with the digest above them.
_CELL_START, _ADD, _REMOVE = 0, 1, 3


def paragraph_digests(
    text: Column, max_chars: int | None = MAX_PARAGRAPH_CHARS
) -> Column:
    """The distinct 60-bit digests of a text's paragraphs; none for a null or blank text.

    A paragraph runs from a visible character to the end of its line, or for ``max_chars``.
    """
    rest = "*" if max_chars is None else f"{{0,{max_chars - 1}}}"
    pattern = lit(rf"[^{WHITE_SPACE}][^\r\n]{rest}")
    paragraphs = regexp_extract_all(coalesce(text.cast("string"), lit("")), pattern, 0)
    return array_distinct(transform(paragraphs, lambda each: _hash(each, _DIGEST_BITS)))


def build_sketch(digests: Column, width: Column) -> Column:
    """The cells of some digests, ``width`` to a table."""
    empty = array_repeat(
        _make_cell(lit(0), *[lit(0).cast("long")] * 2), width * _NUM_TABLES
    )
    return _update_cells(empty, transform(digests, lambda digest: digest * 4 + _ADD))


def format_fingerprint(cells: Column) -> Column:
    """A sketch as text: ``count:digests:checksums`` in hexadecimal for each cell."""
    spelled = transform(
        cells, lambda cell: concat_ws(":", *map(F.hex, _unpack_cell(cell)))
    )
    return array_join(spelled, " ")


def parse_fingerprint(fingerprint: Column) -> Column:
    """The sketch that :func:`format_fingerprint` wrote."""

    def cell(text: Column) -> Column:
        count, *sums = (
            conv(split(text, ":")[at], 16, 10).cast("long") for at in range(3)
        )
        return _make_cell(count.cast("int"), *sums)

    return transform(split(fingerprint, " "), cell)


def decode_sketch_difference(old: Column, new: Column) -> Column:
    """What two equally wide sketches alone tell: digests ``removed`` and ``added``, and ``solved``.

    Unless ``solved``, there are too many differences for this width and the lists are partial.
    """

    def subtract(left: Column, right: Column) -> Column:
        (count, digests, checksums), other = _unpack_cell(left), _unpack_cell(right)
        return _make_cell(
            count - other[0],
            digests.bitwiseXOR(other[1]),
            checksums.bitwiseXOR(other[2]),
        )

    def state(cells: Column, undone: Column, stuck: bool) -> Column:
        return struct(
            cells.alias("cells"), undone.alias("undone"), lit(stuck).alias("stuck")
        )

    def peel(current: Column, _: Column) -> Column:
        cells = current["cells"]
        undone = current["undone"]
        singles = F.filter(cells, _is_pure_cell)
        changes = transform(
            singles, lambda cell: cell["digests"] * 4 + 2 + cell["count"]
        )

        def onward(found: Column) -> Column:
            peeled = state(_update_cells(cells, found), concat(undone, found), False)
            return when(F.size(found) > 0, peeled).otherwise(state(cells, undone, True))

        return when(current["stuck"], current).otherwise(
            let(array_distinct(changes), onward)
        )

    def outcome(final: Column) -> Column:
        def undone_by(action: int) -> Column:
            changes = F.filter(
                final["undone"], lambda change: change.bitwiseAND(3) == action
            )
            return sort_array(transform(changes, lambda change: shiftright(change, 2)))

        return struct(
            undone_by(_REMOVE).alias("removed"),
            undone_by(_ADD).alias("added"),
            forall(final["cells"], _is_empty_cell).alias("solved"),
        )

    start = state(zip_with(old, new, subtract), _empty_digest_array(), False)
    return aggregate(sequence(lit(1), lit(_MAX_PASSES)), start, peel, outcome)


def fingerprint_documents(
    documents: DataFrame,
    width: int = WIDTH,
    max_chars: int | None = MAX_PARAGRAPH_CHARS,
) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of each whole text.

    Texts with the same set of paragraphs have the same fingerprint, and null and blank texts have
    the empty one. Each input row gets a row, null and repeated ids included, and other columns are
    ignored.
    """
    version = _sketch_version(col("text"), _validate_width(width), max_chars)
    fingerprint = format_fingerprint(version["cells"]).alias("fingerprint")
    return select_keyed_texts(documents).select("doc_id", fingerprint)


def compare_versions(
    rows: DataFrame,
    base: str,
    others: Sequence[str],
    width: int = WIDTH,
    max_chars: int | None = MAX_PARAGRAPH_CHARS,
) -> DataFrame:
    """Compare the text in column ``base`` with the text in each of the columns ``others``.

    ``base`` becomes its fingerprint. Each other column becomes a struct of its ``fingerprint``, the
    digests that it has ``removed`` and ``added``, the ``width`` that recovered them, and
    ``likeness``: the share of the paragraphs of either text that both have. Null counts as empty,
    and two empty texts are alike. All rows and all other columns stay as they are.
    """
    named = (
        _sketch_version(rows[name], _validate_width(width), max_chars)
        for name in (base, *others)
    )
    names = [f"version_{at}" for at in range(len(others) + 1)]
    versions = rows.select(struct("*"), *named).toDF("row", *names)
    old, *news = map(col, names)
    results = {name: _diff_versions(old, new, width) for name, new in zip(others, news)}
    results[base] = format_fingerprint(old["cells"])
    columns = (
        results[name] if name in results else col("row")[name] for name in rows.columns
    )
    return versions.select(*columns).toDF(*rows.columns)


def _sketch_version(text: Column, width: int, max_chars: int | None) -> Column:
    def with_cells(digests: Column) -> Column:
        return struct(
            digests.alias("digests"), build_sketch(digests, lit(width)).alias("cells")
        )

    return let(paragraph_digests(text, max_chars), with_cells)


def _diff_versions(old: Column, new: Column, first_width: int) -> Column:
    def attempt(so_far: Column, width: Column) -> Column:
        sketches = (
            when(width == first_width, each["cells"]).otherwise(
                build_sketch(each["digests"], width)
            )
            for each in (old, new)
        )
        retried = struct(
            decode_sketch_difference(*sketches).alias("found"), width.alias("width")
        )
        return when(so_far["found"]["solved"], so_far).otherwise(retried)

    def report(last: Column) -> Column:
        removed = last["found"]["removed"]
        added = last["found"]["added"]
        size = old["digests"]
        shared = try_divide(
            F.size(size) - F.size(removed), F.size(size) + F.size(added)
        )
        likeness = when(last["found"]["solved"], coalesce(shared, lit(1.0)))
        return struct(
            format_fingerprint(new["cells"]).alias("fingerprint"),
            removed.alias("removed"),
            added.alias("added"),
            last["width"].alias("width"),
            likeness.otherwise(raise_error("no sketch was wide enough")).alias(
                "likeness"
            ),
        )

    widths = [first_width]
    while widths[-1] * _WIDTH_GROWTH_FACTOR <= _MAX_WIDTH:
        widths.append(widths[-1] * _WIDTH_GROWTH_FACTOR)
    found = "struct<removed: array<long>, added: array<long>, solved: boolean>"
    untried = lit(None).cast(f"struct<found: {found}, width: int>")
    return aggregate(lit(widths), untried, attempt, report)


def _update_cells(cells: Column, changes: Column) -> Column:
    """Add and remove digests, in the time that it takes to sort them.

    Each table rotates a digest by another third of its bits and takes the top bits as its cell. So
    one sort of all rotations, among marks for where each cell starts, groups the changes by cell.
    """

    def rotated(digest: Column, table: Column) -> Column:
        bits = (table * (_DIGEST_BITS // _NUM_TABLES)).cast("int")
        left = call_function("shiftleft", digest, bits).bitwiseAND(2**_DIGEST_BITS - 1)
        return left.bitwiseOR(call_function("shiftright", digest, _DIGEST_BITS - bits))

    def routed(table: int) -> Column:
        def route(change: Column) -> Column:
            place = rotated(shiftright(change, 2), lit(table))
            return place * 4 + change.bitwiseAND(3) + (table - 1) * 2**62

        return transform(changes, route)

    def update(cell: Column, entry: Column) -> Column:
        place = shiftright(entry, 2).bitwiseAND(2**_DIGEST_BITS - 1)
        digest = rotated(place, _NUM_TABLES - 1 - shiftright(entry, 62))
        count, digests, checksums = _unpack_cell(cell)
        return _make_cell(
            count + (2 - entry.bitwiseAND(3)).cast("int"),
            digests.bitwiseXOR(digest),
            checksums.bitwiseXOR(_hash(digest, _CHECKSUM_BITS)),
        )

    def updated(old: Column, entries: Column) -> Column:
        def is_mark(at: Column) -> Column:
            return coalesce(get(entries, at).bitwiseAND(3) == _CELL_START, lit(True))

        def fill(marks: Column) -> Column:
            def own(at: Column) -> Column:
                return F.slice(entries, marks[at] + 2, marks[at + 1] - marks[at] - 1)

            return transform(old, lambda cell, at: aggregate(own(at), cell, update))

        return let(F.filter(sequence(lit(0), F.size(entries)), is_mark), fill)

    def regrouped(old: Column) -> Column:
        width = call_function("div", F.size(old), lit(_NUM_TABLES))
        step = call_function("div", lit(2**62), width)
        starts = transform(sequence(-width, 2 * width - 1), lambda at: at * step)
        entries = sort_array(concat(starts, *map(routed, range(_NUM_TABLES))))
        return let(entries, lambda bound: updated(old, bound))

    return let(cells, regrouped)


def _make_cell(count: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checksums")
    )


def _unpack_cell(cell: Column) -> tuple[Column, Column, Column]:
    return cell["count"], cell["digests"], cell["checksums"]


def _is_pure_cell(cell: Column) -> Column:
    count, digests, checksums = _unpack_cell(cell)
    return (F.abs(count) == 1) & (_hash(digests, _CHECKSUM_BITS) == checksums)


def _is_empty_cell(cell: Column) -> Column:
    count, digests, checksums = _unpack_cell(cell)
    return (count == 0) & (digests == 0) & (checksums == 0)


def _hash(value: Column, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - bits)


def _empty_digest_array() -> Column:
    return array().cast("array<long>")


def _validate_width(width: int) -> int:
    if width < 1 or width.bit_count() != 1:
        raise ValueError("width must be a power of two")
    return width
