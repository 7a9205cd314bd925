"""Fingerprints of texts that can be subtracted: invertible Bloom lookup tables of passages.

A passage is a stretch of at most `WORDS` words of one paragraph.  Its key is a digest of
44 bits with twelve check bits.  The keys of a text are dealt into groups of about eight,
and a group's table has three parts of cells.  A key lies in one cell of each part; a cell
holds the sum of its keys.

Subtracting two tables cancels the common passages.  Peeling recovers the others: a
cell left with a single valid key, positive or negative by the text it comes from, gives
that key away, and taking it out of its other cells uncovers more.  If cells remain, the
group's tables are built again with twice the cells, chosen by other bits of the keys.

Everything here is a column expression, so it runs inside Spark's own operators.
A null or empty text has no passages; two texts without passages are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 24
ROUNDS = 8
#: For each try, the bits of a key that choose its cell in a part, and the first of these bits for the three parts.
TRIES = ((3, (12, 15, 18)), (4, (21, 25, 29)), (5, (13, 23, 31)))
GROUP = 36  # first of the bits that choose a key's group


def bind(value: str, name: str, body: str) -> str:
    """`body` with `name` standing for a value that is computed once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def deal(keys: str, groups: str) -> str:
    """Keys by group, for a power of two of groups.  They are dealt in two steps, so that a long text's keys are not
    looked at once for every group."""
    coarse = f"shiftleft(1L, cast(log2({groups}) / 2 as int))"
    fine = "filter(some, k -> (shiftright(k, {0}) & (n - 1L)) = g)".format(GROUP)
    some = f"filter(every, k -> (shiftright(k, {GROUP}) & (c - 1L)) = r)"
    # groups that are equal modulo c come from the same coarse part
    parts = f"transform(sequence(0L, c - 1L), r -> {bind(some, 'some', f'transform(sequence(r, n - 1L, c), g -> {fine})')})"
    dealt = bind(parts, "parts", "transform(sequence(0L, n - 1L), g -> parts[cast(g % c as int)][cast(g div c as int)])")
    return bind(keys, "every", bind(f"cast({groups} as bigint)", "n", bind(coarse, "c", dealt)))


def passage_keys(text: str) -> str:
    """Distinct keys of the passages in a text column, in groups of eight or fewer on average."""
    passages = rf"regexp_extract_all(coalesce({text}, ''), '(?:\\S++[ \\t\\x0B\\f\\r]*+){{1,{WORDS}}}+', 0)"
    digests = f"transform({passages}, p -> shiftrightunsigned(xxhash64(rtrim(p)), 20))"
    keys = f"array_distinct(transform({digests}, d -> shiftleft(d, 12) | (xxhash64(d) & 4095L)))"
    return bind(keys, "own", deal("own", "shiftleft(1, cast(ceil(log2(greatest(size(own), 8) / 8D)) as int))"))


def table(keys: str, again: int = 0) -> str:
    """Cells of a group of keys: the sum of the keys in each."""
    bits, parts = TRIES[again]
    return "concat({})".format(", ".join(
        f"transform(sequence(0L, {(2 ** bits - 1) << first}L, {1 << first}L), v -> "
        f"aggregate({keys}, 0L, (a, k) -> if((k & {(2 ** bits - 1) << first}L) = v, a + k, a)))" for first in parts))


def peel(cells: str, again: int = 0) -> str:
    """Keys left in subtracted cells, negative if they come from the second text; null if some stay hidden."""
    bits, parts = TRIES[again]
    places = "array({})".format(", ".join(
        f"named_struct('m', {(2 ** bits - 1) << first}L, 'v', {place << first}L)" for first in parts for place in range(2 ** bits)))
    pure = "array_distinct(filter(s.cells, c -> c != 0L and (abs(c) & 4095L) = (xxhash64(shiftright(abs(c), 12)) & 4095L)))"
    taken = f"zip_with(s.cells, {places}, (c, p) -> aggregate(pure, c, (a, k) -> if((abs(k) & p.m) = p.v, a - k, a)))"
    step = bind(pure, "pure", f"if(size(pure) = 0, named_struct('cells', s.cells, 'found', s.found, 'done', true), "
                              f"named_struct('cells', {taken}, 'found', concat(s.found, pure), 'done', false))")
    start = f"named_struct('cells', {cells}, 'found', cast(array() as array<bigint>), 'done', false)"
    return (f"aggregate(sequence(1, {ROUNDS}), {start}, (s, r) -> if(s.done, s, {step}), "
            f"s -> if(exists(s.cells, c -> c != 0L), null, s.found))")


def difference(a: str, b: str) -> str:
    """Keys in only one of two groups, those of the second negative."""
    tries = [peel(f"zip_with({table(a, again)}, {table(b, again)}, (p, q) -> p - q)", again) for again in range(len(TRIES))]
    # if keys stay hidden in every try, the group's lists themselves are compared
    return f"coalesce({', '.join(tries)}, concat(array_except({a}, {b}), transform(array_except({b}, {a}), k -> -k)))"


def changed_passages(a: str, b: str) -> Column:
    """Keys of the passages that two texts do not share, from their columns of keys; those that only the second has are negative."""
    fit = lambda keys: f"if(size({keys}) = greatest(size({a}), size({b})), {keys}, {deal(f'flatten({keys})', f'greatest(size({a}), size({b}))')})"
    return F.expr(f"flatten(zip_with({fit(a)}, {fit(b)}, (x, y) -> {difference('x', 'y')}))")


def fingerprint(keys: str) -> Column:
    """The tables of a text as a string: the cells in order, in hexadecimal, nothing for an empty one."""
    return F.expr(f"array_join(flatten(transform({keys}, own -> transform({table('own')}, c -> if(c = 0L, '', hex(c))))), ' ')")


def with_keys(df: DataFrame, **texts: str) -> DataFrame:
    """Add a column of passage keys for each named text column."""
    return df.withColumns({name: F.expr(passage_keys(text)) for name, text in texts.items()})


def with_likeness(df: DataFrame, name: str, a: str, b: str) -> DataFrame:
    """Add column `name`, how alike two texts are, from 0 to 1: the share of common passages among all of both."""
    whole = F.expr(f"size(flatten({a})) + size(flatten({b}))")
    counted = df.withColumns({"_changed": F.size(changed_passages(a, b)), "_whole": whole})
    share = (F.col("_whole") - F.col("_changed")) / (F.col("_whole") + F.col("_changed"))
    return counted.withColumn(name, F.when(F.col("_whole") == 0, 1.0).otherwise(share)).drop("_changed", "_whole")
