"""Sketches of document versions whose difference can be read back.

A text's paragraphs are hashed in short stretches of at most ``WORDS`` words, so
that texts which share a few lines or half a paragraph share digests. An
invertible Bloom lookup sketch holds in each cell the number of digests put
there, and the exclusive or of these and of their check values. Subtracting
two sketches cancels what both texts share. A cell left with a single digest
gives it away; taking that digest out of its other cells uncovers more, until
all that differs is known. Where peeling stops early, sketches of twice the
size are tried.

Digests are dealt by value, first to groups and then to small tables of about
``TABLE_DIGESTS`` each, so long texts need no large table. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Most words of a paragraph under one digest, and the characters from which on
#: a word counts as several: scripts without spaces have lines of a single word.
WORDS, WORD_CHARS = 8, 12
#: Digests of both texts that share a table, on average.
TABLE_DIGESTS = 8
#: Cells of a table at the first attempt and after each failure.
CELLS = (24, 48, 96, 192)
#: Cells of the sketch that stands for a whole text.
FINGERPRINT_CELLS = 6
#: Each digest goes to one cell in each of so many parts of a table.
PARTS = 3
#: Rounds of peeling before an attempt counts as failed.
ROUNDS = 5


def digests(text: Column) -> Column:
    """The distinct digests of a text's stretches; none for null or no text."""
    stretch = rf"(?:[^ \n]{{1,{WORD_CHARS}}} ?| ){{1,{WORDS}}}\n?|\n"
    found = F.filter(F.regexp_extract_all(text, F.lit(stretch), F.lit(0)), lambda piece: piece != "")
    return F.coalesce(F.array_distinct(F.transform(found, lambda piece: F.xxhash64(piece))), F.array().cast("array<bigint>"))


def fingerprint(paragraphs: Column) -> Column:
    """The sketch of a whole text in hexadecimal: for each cell the number of
    digests in four digits and their exclusive or in sixteen."""
    sketch = _sketch(paragraphs, F.array().cast("array<bigint>"), FINGERPRINT_CELLS)
    digits = lambda value, n: F.lpad(F.hex(value), n, "0")
    return _let(sketch, lambda parts: F.lower(F.array_join(F.transform(
        F.concat(*[parts[f"part{part}"] for part in range(PARTS)]),
        lambda c: F.concat(digits(c["n"] % 65536, 4), digits(c["key"], 16))), "")))


def difference(first: Column, second: Column) -> Column:
    """The digests in only one of two texts: an array of ``key`` and ``n``,
    which is 1 for the first text and -1 for the second."""
    groups = F.greatest(F.lit(1), F.ceil(F.sqrt((F.size(first) + F.size(second)) / TABLE_DIGESTS)).cast("int"))

    def dealt(both: Column, count: Column, place) -> Column:
        own = lambda keys, number: F.filter(keys, lambda key: F.pmod(place(key), count) == number)
        return F.transform(F.sequence(F.lit(0), count - 1), lambda number: F.struct(
            own(both["first"], number).alias("first"), own(both["second"], number).alias("second")))

    tables = _let(groups, lambda count: F.flatten(F.transform(
        dealt(F.struct(first.alias("first"), second.alias("second")), count, lambda key: key),
        lambda group: dealt(group, count, lambda key: F.shiftright(key, 32)))))

    def resolve(table: Column) -> Column:
        attempts = [_peel(_sketch(table["first"], table["second"], cells), cells) for cells in CELLS]
        return F.coalesce(*attempts, _listed(table["first"], table["second"]))

    return F.flatten(F.transform(tables, resolve))


def likeness(first: Column, second: Column) -> Column:
    """The share of digests that two texts have in common; 1 for equal texts."""
    both = F.size(first) + F.size(second)
    return _let(F.size(difference(first, second)),
                lambda apart: F.when(both == 0, F.lit(1.0)).otherwise((both - apart) / (both + apart)))


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _cell(n: Column, key: Column, check: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), key.cast("long").alias("key"), check.cast("long").alias("check"))


def _put(cell: Column, entries: Column, sign: int) -> Column:
    """A cell after entries are added or taken out."""
    return F.aggregate(entries, cell, lambda c, e: _cell(
        c["n"] + sign * e["n"], c["key"].bitwiseXOR(e["key"]), c["check"].bitwiseXOR(e["check"])))


def _entry(key: Column, n: Column, cells: int) -> Column:
    """A digest with its sign, its check value and its cell in each part."""
    places = [F.pmod(F.xxhash64(key, F.lit(part)), F.lit(cells // PARTS)).cast("int").alias(f"at{part}") for part in range(PARTS)]
    return F.struct(n.alias("n"), key.alias("key"), F.xxhash64(key).alias("check"), *places)


def _sketch(first: Column, second: Column, cells: int) -> Column:
    """The difference of the sketches of two arrays of digests, as a struct
    with an array of cells for each part."""
    signed = F.concat(*[F.transform(keys, lambda key: _entry(key, F.lit(n), cells)) for keys, n in ((first, 1), (second, -1))])
    blank = _cell(F.lit(0), F.lit(0), F.lit(0))
    return _let(signed, lambda entries: F.struct(*[
        F.transform(F.sequence(F.lit(0), F.lit(cells // PARTS - 1)),
                    lambda number: _put(blank, F.filter(entries, lambda e: e[f"at{part}"] == number), 1)).alias(f"part{part}")
        for part in range(PARTS)]))


def _peel(sketch: Column, cells: int) -> Column:
    """All digests of a difference, or null if some can't be told apart."""
    found = "array<struct<n: int, key: bigint>>"
    parts = [f"part{part}" for part in range(PARTS)]

    def step(state: Column, _: Column) -> Column:
        alone = lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["key"]) == c["check"])
        single = F.array_distinct(F.concat(*[
            F.transform(F.filter(state["cells"][part], alone), lambda c: _entry(c["key"], c["n"], cells)) for part in parts]))
        return _let(single, lambda entries: F.when(F.size(entries) == 0, state).otherwise(F.struct(
            F.struct(*[_without(state["cells"][part], entries, f"at{i}").alias(part) for i, part in enumerate(parts)]).alias("cells"),
            F.concat(state["found"], F.transform(entries, lambda e: F.struct(e["n"].alias("n"), e["key"].alias("key"))))
            .alias("found"))))

    start = F.struct(sketch.alias("cells"), F.array().cast(found).alias("found"))
    empty = lambda c: (c["n"] == 0) & (c["key"] == 0) & (c["check"] == 0)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.when(
        F.forall(state["cells"]["part0"], empty) & F.forall(state["cells"]["part1"], empty)
        & F.forall(state["cells"]["part2"], empty), state["found"]))


def _without(cells: Column, entries: Column, place: str) -> Column:
    return F.transform(cells, lambda cell, number: _put(cell, F.filter(entries, lambda e: e[place] == number), -1))


def _listed(first: Column, second: Column) -> Column:
    """The difference by plain comparison, for what no sketch could resolve."""
    only = lambda keys, others, n: F.transform(F.array_except(keys, others),
                                               lambda key: F.struct(F.lit(n).alias("n"), key.alias("key")))
    return F.concat(only(first, second, 1), only(second, first, -1))
