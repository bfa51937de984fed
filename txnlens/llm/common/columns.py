"""String and array column expressions. All run in the JVM and treat null text as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences so that Python workers can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace (space and U+0009 to U+000D)."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"\S+"), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of ``words`` in the text."""
    return size(words(text)).cast("long")


def shingle_hashes(text: Column | str, shingle_size: int) -> Column:
    """Return the XXH64 hash (seed 42) of each space-joined shingle of ``shingle_size`` words, including duplicates.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """

    def hash_shingles(tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - shingle_size, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                concat_ws(
                    " ",
                    *(get(tokens, start + offset) for offset in range(shingle_size))
                )
            ),
        )
        return when(size(tokens) > 0, hashes).otherwise(array())

    return let(words(text), hash_shingles)


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash key for ``cols``. A 64-bit hash is likely to collide at ten billion rows."""
    return struct(
        xxhash64(lit(1), *cols).alias("high"), xxhash64(lit(2), *cols).alias("low")
    )


def count_below(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements less than ``value`` by binary search in an ascending array of at most ``max_size`` elements."""
    strides = lit(
        [1 << power for power in reversed(range(max(max_size, 1).bit_length()))]
    )

    def advance(position: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, position + stride - 1) < value, position + stride
        ).otherwise(position)

    return aggregate(strides, lit(0), advance)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array. A Hillis-Steele scan avoids quadratic appends."""

    def scan_step(sums: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(items: Column) -> Column:
        powers = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(powers, items, scan_step)

    return let(values, scan)
