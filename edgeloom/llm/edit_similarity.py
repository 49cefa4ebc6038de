"""Word-level edit distance threshold checks, implemented with built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    array_union,
    call_function,
    col,
    decode,
    expr,
    greatest,
    lit,
    lpad,
    pmod,
    reverse,
    size,
    transform,
    unhex,
    when,
    zip_with,
)

# Every code point in this range is a valid character.
_FIRST_LETTER, _LETTERS = 0x10000, 0x100000


def floor_fraction_sql(count: str, fraction: Fraction) -> str:
    """Return SQL for the exact floor of the 32-bit ``count`` multiplied by ``fraction``."""
    # Decimals are slow, so use them only when the product may overflow 64 bits.
    widened = (
        f"bigint({count})"
        if fraction.numerator < 2**32
        else f"decimal(bigint({count}))"
    )
    return f"int({widened} * {fraction.numerator} DIV {fraction.denominator})"


def are_sizes_compatible(
    left_size: str, right_size: str, max_edit_ratio: Fraction
) -> Column:
    """Check whether two sequence lengths are close enough to meet the edit distance threshold."""
    return expr(
        f"abs({left_size} - {right_size}) <= {floor_fraction_sql(f'greatest({left_size}, {right_size})', max_edit_ratio)}"
    )


def are_similar(left_col: str, right_col: str, max_edit_ratio: Fraction) -> Column:
    """Check whether two hash arrays are within ``max_edit_ratio`` times the longer length in edits.

    Edit distance takes quadratic time, so it is computed only when cheaper upper and lower bounds
    are inconclusive, and only after stripping the common prefix and suffix.
    """
    max_edits = expr(
        floor_fraction_sql(
            f"greatest(size({left_col}), size({right_col}))", max_edit_ratio
        )
    )

    def within_hamming_limit(a: Column, b: Column) -> Column:
        return size(array_remove(_elementwise_equal(a, b), True)) <= max_edits

    def within_levenshtein_limit(
        a: Column, b: Column, word_to_code: Callable[[Column], Column]
    ) -> Column:
        texts = (_encode_words_as_chars(words, word_to_code) for words in (a, b))
        return call_function("levenshtein", *texts, max_edits) >= 0

    def check_distance(a: Column, b: Column) -> Column:
        def is_collision_free(words: Column) -> Column:
            codes = transform(words, lambda word: pmod(word, lit(_LETTERS)))
            return size(array_distinct(codes)) == size(words)

        # Character collisions can only lower the distance. If any occur, recheck with each word
        # encoded by its first position in `a`.
        exact_check = within_levenshtein_limit(
            a, b, lambda word: array_position(a, word)
        )
        confirmed = bind_once(array_union(a, b), is_collision_free) | exact_check
        return within_hamming_limit(a, b) | (
            within_levenshtein_limit(a, b, lambda word: word) & confirmed
        )

    def strip_suffix_and_check(a: Column, b: Column) -> Column:
        return _with_common_prefix_removed(reverse(a), reverse(b), check_distance)

    def has_insufficient_overlap(words: Column, unmatched: Column) -> Column:
        return (
            size(words) - size(unmatched)
            < greatest(size(left_col), size(right_col)) - max_edits
        )

    def has_too_many_unmatched(a: Column, b: Column) -> Column:
        def find_occurrences(unmatched: Column) -> Column:
            return F.filter(a, lambda word: array_contains(unmatched, word))

        return has_insufficient_overlap(
            a, bind_once(array_except(a, b), find_occurrences)
        )

    a, b = col(left_col), col(right_col)
    return (
        when(has_insufficient_overlap(a, array_except(a, b)), False)
        .when(within_hamming_limit(a, b), True)
        .when(has_too_many_unmatched(b, a) | has_too_many_unmatched(a, b), False)
        .otherwise(_with_common_prefix_removed(a, b, strip_suffix_and_check))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _elementwise_equal(a: Column, b: Column) -> Column:
    return zip_with(a, b, lambda x, y: x.eqNullSafe(y))


def _with_common_prefix_removed(
    a: Column, b: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to two arrays after stripping their common prefix. The arrays must differ."""

    def slice_from(start: Column) -> Column:
        return array(F.slice(a, start, size(a)), F.slice(b, start, size(b)))

    first_mismatch = array_position(_elementwise_equal(a, b), False).cast("int")
    return bind_once(
        bind_once(first_mismatch, slice_from), lambda pair: func(pair[0], pair[1])
    )


def _encode_words_as_chars(
    words: Column, word_to_code: Callable[[Column], Column]
) -> Column:
    """Encode each word as one character, so that ``levenshtein`` counts word-level edits."""

    def to_hex_code_point(word: Column) -> Column:
        return lpad(
            F.hex(_FIRST_LETTER + pmod(word_to_code(word), lit(_LETTERS))), 8, "0"
        )

    return decode(unhex(array_join(transform(words, to_hex_code_point), "")), "UTF-32")
