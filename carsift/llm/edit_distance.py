"""Edit distance and its helpers as Spark SQL expressions. Arguments are column names; characters are code points."""

from carsift.functions.sql import listed

_MAX_BAND_WIDTH = 63
_FIRST_CHUNK_LENGTH = 8


def banded_distance(left: str, right: str, limit: int) -> str:
    """Build SQL for the Levenshtein distance between two strings, capped at ``limit + 1``.

    Uses the Wu-Manber bit-parallel automaton, restricted to a band of ``2 * limit + 1`` diagonals.
    After ``i`` characters of ``left``, bit ``limit + d`` of word ``e`` indicates whether they match
    the first ``i + d`` characters of ``right`` within ``e`` edits. The scan skips the common prefix,
    then reads chunks of doubling length, stopping early once no bits are set.
    """
    if not 0 < 2 * limit + 1 <= _MAX_BAND_WIDTH:
        raise ValueError(f"The limit must lie between 0 and {_MAX_BAND_WIDTH // 2}.")
    edits = range(limit + 1)
    length_diff = f"length({right}) - length({left})"
    size = f"shiftleft({_FIRST_CHUNK_LENGTH}, k)"
    start = f"same + {size} - {_FIRST_CHUNK_LENGTH - 1}"
    chunks = (
        f"substr({left}, {start}, {size})",
        f"substr(space({limit}) || {right}, {start}, {size} + {2 * limit})",
    )
    merge_fn = f"(t, k) -> IF(t.e{limit} = 0 OR {start} > length({left}), t, {_advance_state('t', *chunks, limit)})"
    initial_state = listed(f"{(2 << e) - 1 << limit}L AS e{e}" for e in edits)
    num_accepting = " + ".join(
        f"(shiftright(t.e{e}, {limit} + {length_diff}) & 1)" for e in edits
    )
    chunk_ids = (
        f"sequence(0, INT(log2(octet_length({left}) / {_FIRST_CHUNK_LENGTH} + 1)))"
    )
    distance = f"aggregate({chunk_ids}, struct({initial_state}), {merge_fn}, t -> {limit + 1} - ({num_accepting}))"
    return f"IF(abs({length_diff}) > {limit}, {limit + 1}, {_let_expr('same', common_prefix_length(left, right), distance)})"


def bigram_parities(text: str) -> str:
    """Build SQL for a 64-bit sketch in which every bigram flips one bit. An edit changes at most four bits."""
    bigrams = "transform(b, (c, i) -> hash(c, get(b, i + 1)))"
    return _let_expr(
        "b",
        f"split({text} || ' ', '')",
        f"aggregate({bigrams}, 0L, (s, h) -> s ^ shiftleft(1L, h))",
    )


def common_prefix_length(left: str, right: str) -> str:
    """Build SQL for the length of the longest common prefix of two strings, using binary search."""
    next_length = "n + shiftleft(1, bit)"
    merge_fn = f"(n, bit) -> IF(startswith({right}, substr({left}, 1, {next_length})), {next_length}, n)"
    return f"least(aggregate(sequence(INT(log2(octet_length({left}) + 1)), 0, -1), 0, {merge_fn}), length({left}))"


def _advance_state(state: str, left: str, right: str, limit: int) -> str:
    """Build SQL that advances the automaton's ``state`` over the chunk ``left``.

    The ``right`` chunk includes ``limit`` extra characters on each side.
    """
    matches = " | ".join(
        f"IF(c <=> get(b, i + {bit}), {1 << bit}L, 0L)" for bit in range(2 * limit + 1)
    )
    words = ["(s.e0 & m)"]
    for e in range(1, limit + 1):
        substitution = f"s.e{e - 1}"
        deletion = f"shiftright(s.e{e - 1}, 1)"
        insertion = f"shiftleft({words[-1]}, 1)"
        words.append(f"((s.e{e} & m) | {substitution} | {deletion} | {insertion})")
    next_state = listed(f"{word} AS e{e}" for e, word in enumerate(words))
    masks = f"transform(split({left}, ''), (c, i) -> {matches})"
    return _let_expr(
        "b",
        f"split({right}, '')",
        f"aggregate({masks}, {state}, (s, m) -> struct({next_state}))",
    )


def _let_expr(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"
