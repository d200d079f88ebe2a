"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

Each digest is added to three cells, which hold a count, the digests combined by exclusive or, and the same of a
check value. The tables of two versions can be subtracted: what they share cancels out, and a cell with
one digest left gives it away. Taking that digest out of its other cells frees more, until none are left.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEAD, HEAD_PIECE, PIECE = 256, 32, 256
PEEL_ROUNDS = 12
# Digests are parted by hash into sections of about this many, each with tables of its own, so that the work
# grows in proportion to the text. A table has three parts of WIDTHS[0] cells, or of the next width when those fail.
SECTION = 16
WIDTHS = (8, 16, 32, 64)


def paragraph_digests(text: Column) -> Column:
    """Distinct hashes of the paragraphs of `text`, long ones in pieces; null counts as empty.

    Lines are cut every 256 characters, and the first 256 characters of a text every 32, so that short
    texts have several pieces too.
    """
    text = F.coalesce(text, F.lit(""))
    pieces = F.concat(F.regexp_extract_all(F.left(text, F.lit(HEAD)), F.lit(rf"[\s\S]{{1,{HEAD_PIECE}}}"), F.lit(0)),
                      F.regexp_extract_all(F.substring(text, HEAD + 1, 2**31 - 1), F.lit(rf"[^\n]{{1,{PIECE}}}\n?|\n"), F.lit(0)))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def once(values: list[Column], use) -> Column:
    """`use(*values)` with each value computed once, however often `use` reads it."""
    held = F.array(F.struct(*[v.alias(f"v{i}") for i, v in enumerate(values)]))
    return F.transform(held, lambda x: use(*[x[f"v{i}"] for i in range(len(values))]))[0]


def sections(digests: Column, count: Column) -> Column:
    """The digests parted into `count` arrays by hash."""
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.filter(
        digests, lambda d: F.pmod(F.shiftright(d, 40), count) == i))


def section_count(digests: Column) -> Column:
    """A power of two, so that texts of about one length have fingerprints of one size."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.lit(1.0), F.size(digests) / SECTION)))).cast("int")


def cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), key.cast("long").alias("key"), check.cast("long").alias("check"))


def entry(n: Column, digest: Column, turn: int) -> Column:
    """A digest with its three cells, one in each part of a table: as the bits of a long, or as a hash if there are more.

    Each turn places the digests by other hash bits, so that those which shared all cells are parted.
    """
    width = WIDTHS[turn]
    cells = F.xxhash64(digest, F.lit(turn)) if turn else digest
    if 3 * width <= 64:
        bits = [F.call_function("shiftleft", F.expr(f"{1 << (j * width)}L"),
                                F.shiftright(cells, 12 * j).bitwiseAND(width - 1).cast("int")) for j in range(3)]
        cells = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    return F.struct(n.cast("int").alias("n"), digest.alias("key"), F.xxhash64(digest).alias("check"), cells.alias("cells"))


def in_cell(cells: Column, i: Column, turn: int) -> Column:
    """Whether the `cells` of an entry include cell `i`."""
    width = WIDTHS[turn]
    if 3 * width <= 64:
        return F.getbit(cells, i) == 1
    part = F.floor(i / width).cast("int")
    return F.call_function("shiftright", cells, 12 * part).bitwiseAND(width - 1) == i % width


def combined(cells: Column, entries: Column, sign: int, turn: int) -> Column:
    """Add (sign 1) or take out (sign -1) entries from all their cells."""
    change = lambda c, e: cell(c["n"] + sign * e["n"], c["key"].bitwiseXOR(e["key"]), c["check"].bitwiseXOR(e["check"]))
    return F.transform(cells, lambda c, i: F.aggregate(F.filter(entries, lambda e: in_cell(e["cells"], i, turn)), c, change))


def lookup_table(digests: Column, turn: int = 0) -> Column:
    """The cells of a set of digests."""
    empty = F.array_repeat(cell(F.lit(0), F.lit(0), F.lit(0)), 3 * WIDTHS[turn])
    return once([F.transform(digests, lambda d: entry(F.lit(1), d, turn))], lambda entries: combined(empty, entries, 1, turn))


def subtract(a: Column, b: Column) -> Column:
    """What two tables of the same turn do not share."""
    return F.zip_with(a, b, lambda x, y: cell(x["n"] - y["n"], x["key"].bitwiseXOR(y["key"]), x["check"].bitwiseXOR(y["check"])))


def peel(table: Column, turn: int) -> Column:
    """The digests in a subtracted table; null when it holds too many to be told apart."""
    start = F.struct(table.alias("cells"), F.array().cast("array<long>").alias("found"))

    def take_out(state: Column, _: Column) -> Column:
        alone = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["key"])))
        entries = F.array_distinct(F.transform(alone, lambda c: entry(c["n"], c["key"], turn)))
        return once([entries], lambda e: F.when(F.size(e) == 0, state).otherwise(F.struct(
            combined(state["cells"], e, -1, turn).alias("cells"), F.concat(state["found"], e["key"]).alias("found"))))

    full = lambda state: F.exists(state["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEEL_ROUNDS)), start, take_out,
                       lambda state: F.when(~full(state), state["found"]))


def tables(digests: Column, count: Column | None = None) -> Column:
    """The fingerprint of a set of digests: the cells of each of its `count` sections."""
    count = section_count(digests) if count is None else count
    return F.transform(sections(digests, count), lambda x: lookup_table(x))


def differing_digests(a: Column, b: Column, a_tables: Column, b_tables: Column) -> Column:
    """Digests that only one of two documents has, by section, from their subtracted fingerprints.

    Of two fingerprints of different size, the smaller is made anew with as many sections as the other. A section
    whose tables hold too many digests to be told apart is tried again with larger ones and other hash bits. If the
    largest fail too, its digests are compared themselves.
    """
    resized = lambda digests, own, n: F.when(F.size(own) == n, own).otherwise(tables(digests, n))
    attempt = lambda x, y, turn: peel(subtract(lookup_table(x, turn), lookup_table(y, turn)), turn)
    exact = lambda x, y: F.concat(F.array_except(x, y), F.array_except(y, x))
    return once([F.greatest(F.size(a_tables), F.size(b_tables))], lambda n: F.transform(
        F.arrays_zip(F.zip_with(resized(a, a_tables, n), resized(b, b_tables, n), subtract).alias("cells"),
                     sections(a, n).alias("a"), sections(b, n).alias("b")),
        lambda s: F.coalesce(peel(s["cells"], 0), *[attempt(s["a"], s["b"], i) for i in range(1, len(WIDTHS))],
                             exact(s["a"], s["b"]))))


def likeness(a: Column, b: Column, a_tables: Column, b_tables: Column) -> Column:
    """Shared digests over all digests of two documents, 0 to 1, from their fingerprints (`tables`); 1 for two empty texts."""
    total = F.size(a) + F.size(b)
    differing = F.aggregate(differing_digests(a, b, a_tables, b_tables), F.lit(0), lambda n, d: n + F.size(d))
    return once([differing], lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)))


def described(cells: Column) -> Column:
    """A fingerprint as text: count and digests of each cell in hexadecimal; equal texts have equal ones."""
    return F.array_join(F.transform(F.flatten(cells), lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["key"]))), " ")
