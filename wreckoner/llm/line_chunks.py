"""Corpus-wide deduplication of repeated line spans, using only built-in Spark functions.

Each line starts one chunk and ends another: the shortest spans, forwards and backwards from that
line, that meet the removal threshold. Chunks overlap and fully cover any longer span, so a repeated
passage is matched in full regardless of the surrounding lines.

Chunks with a unique rolling hash cannot be duplicates. The rest are grouped by exact content.
Partial aggregation reduces each group to its first occurrence before the shuffle, so a passage in a
third of all documents costs no more than a rare one. Lines in all later occurrences are removed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wreckoner.llm.columns import row_struct

_COUNTS = ("n_lines", "n_removed_lines")


def remove_repeated_chunks(
    docs: DataFrame, *, min_lines: int = 2, min_chars: int = 40, min_words: int = 51
) -> DataFrame:
    """Remove spans of whole lines from each ``text`` if they occur earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by start line. A repeated span is
    removed in full if it has at least ``min_words`` words, or at least ``min_lines`` lines and
    ``min_chars`` code points. Words are split on ASCII whitespace. ``min_lines=1`` also removes
    single repeated lines with fewer than ``min_words`` words.

    Every row is returned, with ``n_lines`` (before removal) and ``n_removed_lines``. Lines are split
    on line feeds. A null text stays null and has no lines; a text with all lines removed becomes
    empty. Rows with the same id and text count as one document and get the same result; different
    texts with the same id are ordered by hash. There is no limit on text length.
    """
    rows = docs.select(
        row_struct(docs, without=_COUNTS), _document_key().alias("document"), "text"
    )
    # All three passes below reuse this shuffle of the texts.
    texts = (
        line_chunks(rows.select("document", "text"), min_lines, min_chars, min_words)
        .repartition("document")
        .dropDuplicates(["document"])
    )

    hashed = texts.withColumn("hashes", transform("lines", lambda line: xxhash64(line)))
    candidates = _exclude_chunks(
        texts, _first_occurrences(hashed, _rolling_hash).filter("n_equal = 1")
    )
    first_occurrences = _first_occurrences(
        candidates, lambda chunk: _concat_lines(_line_numbers(chunk))
    )
    duplicates = _exclude_chunks(candidates, first_occurrences)

    removed_lines = flatten(transform("chunks", _line_numbers))
    retained_lines = array_except(sequence(lit(0), F.size("lines") - 1), removed_lines)
    deduplicated = duplicates.withColumn("kept", retained_lines).select(
        "document",
        _concat_lines(col("kept")).alias("text"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_removed_lines"),
    )

    without_text = rows.select(
        col("row").withField("text", lit("")).alias("row"), "document"
    )
    counts = [coalesce(name, lit(0)).cast("long").alias(name) for name in _COUNTS]
    return (
        without_text.join(deduplicated, "document", "left")
        .withColumn("row", col("row").withField("text", col("text")))
        .select("row.*", *counts)
    )


def line_chunks(
    texts: DataFrame, min_lines: int, min_chars: int, min_words: int
) -> DataFrame:
    """Split the ``text`` of each ``document`` into ``lines`` and list its overlapping ``chunks``.

    A chunk is packed into a long: start line in the high 32 bits, line count in the low 32 bits.
    Spark's array set operations take linear time for numbers but quadratic time for structs.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be one or more")
    last_line = F.size("lines") - 1
    # Line feeds count as code points, so even empty lines form a chunk within this distance.
    max_distance = max(min_lines, min_chars)

    def make_size(n_lines: Column, n_chars: Column, n_words: Column) -> Column:
        return struct(
            n_lines.alias("lines"), n_chars.alias("chars"), n_words.alias("words")
        )

    def meets_threshold(size: Column) -> Column:
        meets_lines_and_chars = (size["lines"] >= min_lines) & (
            size["chars"] >= min_chars
        )
        return meets_lines_and_chars | (size["words"] >= min_words)

    def add_line(size: Column, line_no: Column) -> Column:
        n_chars = get("n_chars", line_no)
        n_words = get("n_words", line_no)
        return make_size(
            size["lines"] + 1, size["chars"] + 1 + n_chars, size["words"] + n_words
        )

    def extend_if_short(size: Column, line_no: Column) -> Column:
        return when(meets_threshold(size), size).otherwise(add_line(size, line_no))

    def find_chunk(line_no: Column, step: int) -> Column:
        empty = make_size(lit(0), lit(-1), lit(0))
        search_end = least(greatest(line_no + step * max_distance, lit(0)), last_line)
        searched_length = aggregate(
            sequence(line_no, search_end),
            empty,
            extend_if_short,
            lambda acc: when(meets_threshold(acc), acc["lines"]),
        )
        # aggregate() cannot short-circuit, so check the common one- and two-line cases first.
        one_line = add_line(empty, line_no)
        two_lines = add_line(one_line, line_no + step)
        n_lines = (
            when(meets_threshold(one_line), 1)
            .when(meets_threshold(two_lines), 2)
            .otherwise(searched_length)
        )
        first_line = line_no if step > 0 else line_no - n_lines + 1
        return shiftleft(first_line.cast("long"), 32) + n_lines

    forward = transform("lines", lambda _, line_no: find_chunk(line_no, 1))
    backward = transform("lines", lambda _, line_no: find_chunk(line_no, -1))
    return (
        texts.filter(col("text").isNotNull())
        .select("document", split("text", "\n").alias("lines"))
        .withColumn("n_chars", transform("lines", lambda s: length(s)))
        .withColumn(
            "n_words", transform("lines", lambda s: regexp_count(s, lit(r"\S+")))
        )
        .select(
            "document",
            "lines",
            array_compact(array_union(forward, backward)).alias("chunks"),
        )
    )


def _document_key() -> Column:
    """Build the composite key used to identify and order documents."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def _first_occurrences(texts: DataFrame, key: Callable[[Column], Column]) -> DataFrame:
    """Return the earliest (document, chunk) and the occurrence count, n_equal, for each ``key``."""
    keyed = transform(
        "chunks", lambda chunk: struct(chunk.alias("chunk"), key(chunk).alias("key"))
    )
    return (
        texts.select("document", inline(keyed))
        .groupBy("key")
        .agg(
            F.min(struct("document", "chunk")).alias("place"),
            count("*").alias("n_equal"),
        )
        .select("place.*", "n_equal")
    )


def _exclude_chunks(texts: DataFrame, excluded: DataFrame) -> DataFrame:
    """Remove the (document, chunk) pairs in ``excluded`` from the ``chunks`` of ``texts``."""
    excluded_by_doc = excluded.groupBy("document").agg(
        collect_list("chunk").alias("listed")
    )
    remaining = coalesce(array_except("chunks", "listed"), "chunks")
    return (
        texts.join(excluded_by_doc, "document", "left")
        .withColumn("chunks", remaining)
        .drop("listed")
    )


def _line_numbers(chunk: Column) -> Column:
    first_line = shiftright(chunk, 32).cast("int")
    return sequence(
        first_line, first_line + chunk.bitwiseAND(2**32 - 1).cast("int") - 1
    )


def _concat_lines(line_numbers: Column) -> Column:
    # Inside a lambda, slice() would copy all lines of the text for every chunk.
    return array_join(
        transform(line_numbers, lambda line_no: get("lines", line_no)), "\n"
    )


def _rolling_hash(chunk: Column) -> Column:
    """Compute a cyclic polynomial hash over the ``hashes`` of a chunk's lines."""

    def update_hash(acc: Column, line_no: Column) -> Column:
        rotated = shiftleft(acc, 1).bitwiseOR(shiftrightunsigned(acc, 63))
        return rotated.bitwiseXOR(get("hashes", line_no))

    return aggregate(_line_numbers(chunk), lit(0).cast("long"), update_hash)
