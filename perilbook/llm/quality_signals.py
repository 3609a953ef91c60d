"""Quality signals that distinguish prose from junk, computed as Spark expressions over whole texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from perilbook.llm.columns import with_struct_fields

# Punctuation expected in prose. A word containing any other non-letter character is irregular.
_PROSE_PUNCTUATION = r""".,'"()\-:;?!¿¡„…、。，！？\p{M}\p{Pi}\p{Pf}\p{Pd}"""

# In Java regexes, \s matches the space and the characters from tab through carriage return.
_COUNTED_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\s](?<!\p{M})",
    "n_capitals": r"\p{Lu}",
    "n_sentence_ends": r"[.!?。！？](?:(?!\S)|(?<![.!?]))",
    "n_punctuation_runs": r"""([!"#$%&'()*+,\-/:;<=>?@^_|~])\1++""",
    "n_letterless_words": r"[^\p{L}\s](?<!\S\S)[^\p{L}\s]*+(?!\S)",
    "n_irregular_words": rf"[^\p{{L}}\s](?<![{_PROSE_PUNCTUATION}])\S*+",
}


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add or replace the following counts as bigint columns. Null text is treated as empty.

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, their total length in code points
    - ``n_repeat_words``, the words covered by a word trigram that occurs more than once in the text
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line
    - ``n_symbols``, ``n_non_letters``, ``n_capitals``, ``n_sentence_ends``, ``n_punctuation_runs``,
      ``n_letterless_words`` and ``n_irregular_words``
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def count_words(words: Column) -> Column:
        return _counts_struct(
            n_words=size(words), n_repeat_words=_count_repeated_trigram_words(words)
        )

    def count_lines(lines: Column) -> Column:
        return _counts_struct(
            n_lines=size(lines), n_dup_lines=size(lines) - size(array_distinct(lines))
        )

    pattern_counts = {
        name: regexp_count(text, lit(pattern))
        for name, pattern in _COUNTED_PATTERNS.items()
    }
    word_chars = length(replace(text, lit(" "))) - regexp_count(text, lit(r"[\t-\r]"))
    docs = with_struct_fields(
        docs, _bind_once(array_remove(split(text, r"\s++"), ""), count_words)
    )
    docs = with_struct_fields(
        docs,
        _bind_once(
            F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")), count_lines
        ),
    )
    return with_struct_fields(
        docs, _counts_struct(word_chars=word_chars, **pattern_counts)
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are first sorted by hash, which is cheap. Only the few with duplicate hashes are sorted by text.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(3)]

    def pack_hash_and_position(position: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(position)), 32) + position

    def has_same_hash(left: Column, right: Column) -> Column:
        return shiftright(left.bitwiseXOR(right), 32) == 0

    def resolve_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"),
            position.alias("position"),
        )

    starts = when(size(words) >= 3, sequence(lit(0), size(words) - 3)).otherwise(
        array()
    )
    candidates = _keep_duplicates(
        transform(starts, pack_hash_and_position), has_same_hash
    )
    duplicates = _keep_duplicates(
        transform(candidates, resolve_trigram),
        lambda left, right: left.words == right.words,
    )
    covered_positions = transform(
        duplicates, lambda trigram: sequence(trigram.position, trigram.position + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _keep_duplicates(
    entries: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Sort the entries and keep those that match an adjacent entry according to ``is_equal``."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def equals_next(index: Column) -> Column:
            return is_equal(get(sorted_entries, index), get(sorted_entries, index + 1))

        pair_starts = F.filter(sequence(lit(0), size(sorted_entries)), equals_next)
        indices = array_distinct(
            flatten(transform(pair_starts, lambda index: array(index, index + 1)))
        )
        return transform(indices, lambda index: sorted_entries[index])

    return _bind_once(sort_array(entries), select_duplicates)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating the value once per row however often it is referenced."""
    return transform(array(value), func)[0]


def _counts_struct(**counts: Column) -> Column:
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))
