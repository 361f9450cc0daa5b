"""Bin-pack document pieces into as few training sequences as possible.

No three pieces above a third of the capacity fit together, so placing these is a matching problem:
in descending order of length, each is paired with the largest piece that still fits, which
maximises the number of pairs. The smaller pieces are then placed by best-fit decreasing.

Pieces are hash-partitioned into shards of a few thousand sequences. Every shard has the same length
distribution as the full dataset, so packing them independently costs about one partially filled
sequence per shard.
"""

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wreckoner.llm.columns import assign_group, row_struct
from wreckoner.llm.tokens import token_pieces
from wreckoner.operators.skew import skew_aware_join
from wreckoner.runtime import session_setting, register_module_by_value
from wreckoner.sources.storage import checkpointed

register_module_by_value(__name__)

SEQUENCES_PER_SHARD = 8_192
PIECES_PER_SHARD = 200_000

# Tokenizing a batch takes about five times its size in memory.
_SMALL_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of doc_id, piece and length, up to ``capacity``.

    A sequence is filled contiguously from offset 0. Sequence ids are unique but not consecutive.
    Ties in length are broken by a hash of doc_id and piece, so results are deterministic. Duplicate
    rows and rows without an id are all placed, and a null length counts as 0.
    """
    rows = checkpointed(
        pieces.select(
            row_struct(pieces, without=("sequence_id", "offset")),
            coalesce("length", lit(0)).alias("length"),
            xxhash64("doc_id", "piece").alias("key"),
            monotonically_increasing_id().alias("serial"),
        )
    )

    def pack_shard(shard_key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("key", "ascending")])
        sequences, offsets = place(group["length"].to_pylist(), capacity)
        first_id = shard_key[0].as_py() << 20
        sequence_ids = [first_id + sequence for sequence in sequences]
        return pa.table(
            {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = (
        _with_shards(rows, capacity).groupBy("shard").applyInArrow(pack_shard, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def plan_sequences(docs: DataFrame, capacity: int) -> DataFrame:
    """Pack the ``token_pieces`` of ``docs``, replacing the large ids column with ``ids_crc32``."""
    pieces = token_pieces(docs, capacity)
    with session_setting(docs.sparkSession, *_SMALL_BATCHES):
        return pack_pieces(
            pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
        )


def pack_documents(docs: DataFrame, capacity: int) -> DataFrame:
    """Return the rows of ``plan_sequences`` with their ``ids``, ready for ``assemble_sequences``.

    Token ids are joined back after packing, so no Python worker holds a whole shard's tokens.
    """
    numbered = token_pieces(docs, capacity).withColumn(
        "serial", monotonically_increasing_id()
    )
    with session_setting(docs.sparkSession, *_SMALL_BATCHES):
        pieces = checkpointed(numbered)
    layout = pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )
    return layout.join(pieces.select("serial", "ids"), "serial").drop("serial")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ids, doc_ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id")))
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )


def place(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign a sequence and offset to each of ``lengths``, which must be in descending order."""
    sequences = [0] * len(lengths)
    offsets = [0] * len(lengths)
    free_space_index = _FreeSpaceIndex()
    n_large = sum(3 * length > capacity for length in lengths)
    n_sequences = 0
    for members in _pair_large_pieces(lengths[:n_large], capacity):
        used = 0
        for item in members:
            sequences[item], offsets[item] = n_sequences, used
            used += lengths[item]
        free_space_index.put(capacity - used, n_sequences)
        n_sequences += 1
    for item in range(n_large, len(lengths)):
        free_space, sequence = free_space_index.take_tightest(lengths[item]) or (
            capacity,
            n_sequences,
        )
        n_sequences = max(n_sequences, sequence + 1)
        sequences[item], offsets[item] = sequence, capacity - free_space
        free_space_index.put(free_space - lengths[item], sequence)
    return sequences, offsets


def _pair_large_pieces(
    lengths: Sequence[int], capacity: int
) -> Iterator[tuple[int, ...]]:
    unpaired = list(reversed(range(len(lengths))))
    while unpaired:
        largest = unpaired.pop()
        n_fitting = bisect_right(
            unpaired, capacity - lengths[largest], key=lengths.__getitem__
        )
        yield (largest, unpaired.pop(n_fitting - 1)) if n_fitting else (largest,)


class _FreeSpaceIndex:
    """An index of sequences by remaining capacity, for best-fit lookups."""

    def __init__(self):
        self._sizes: list[int] = []
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def put(self, free_space: int, sequence: int) -> None:
        if not self._sequences[free_space]:
            insort(self._sizes, free_space)
        self._sequences[free_space].append(sequence)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        position = bisect_right(self._sizes, length - 1)
        if position == len(self._sizes):
            return None
        free_space = self._sizes[position]
        if len(self._sequences[free_space]) == 1:
            del self._sizes[position]
        return free_space, self._sequences[free_space].pop()


def _with_shards(rows: DataFrame, capacity: int) -> DataFrame:
    """Assign rows to shards by key, salting shards skewed by a hot key with the serial number."""
    load_factor = greatest(
        F.sum("length") / (capacity * SEQUENCES_PER_SHARD),
        count("*") / PIECES_PER_SHARD,
    )
    n_shards, max_length = rows.agg(
        greatest(ceil(load_factor), lit(1)), F.max("length")
    ).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    sharded = rows.withColumn("shard", assign_group(n_shards, "key"))
    skewed_shards = (
        sharded.groupBy("shard")
        .agg(floor(load_factor).alias("parts"))
        .filter("parts > 1")
    )
    joined = skew_aware_join(sharded, skewed_shards, ["shard"], "serial", "left")
    salt = coalesce(assign_group(col("parts"), "serial"), lit(0))
    return joined.withColumn("shard", col("shard") + n_shards * salt).drop(
        "parts", "serial"
    )
