"""Near-duplicate clustering by exact Jaccard similarity of word shingle sets.

1. Count shingle frequencies and prune documents that share too few shingles to have a match.
2. Keep one representative of each group of documents with identical sets.
3. Group the remaining documents into *neighbourhoods*: documents in one size band that share one of
   their rarest shingles. Prefix filtering (Xiao et al., 2008) puts every similar pair in at least one.
4. Split neighbourhoods into tiles of bounded size, where a bitmap filter prunes most pairs and the
   rest are verified by set intersection.

Clustering only needs edges that merge components. A neighbourhood spanning several tiles is first
randomly partitioned twice, which connects a large cluster of near duplicates in linear time. Only
the members left outside its largest component are then compared with all the others, so no edge
between components is missed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from wreckoner.llm.bitmap_tiles import find_tile_edges
from wreckoner.llm.columns import assign_group, row_struct
from wreckoner.llm.linked_groups import connected_components
from wreckoner.llm.shingle_census import profile_shingle_sets
from wreckoner.operators.skew import skew_aware_join
from wreckoner.sources.storage import Store, checkpointed, scratch_tables

SHINGLES_PER_BLOCK = 250_000
# Added to each document's size to bound the number of short documents per block.
_ROW_WEIGHT = 250


def similarity_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each document's doc_id, n_shingles and component_id (its component's smallest id).

    A document's set contains its distinct shingles of ``width`` words, with ASCII letters
    lowercased; a shorter text forms a single shingle. Two documents share an edge if the Jaccard
    similarity of their sets is at least ``threshold``, and edges are followed transitively.
    Shingles are compared by 64-bit hash, and texts are never truncated.

    Null, empty and blank texts have no shingles or edges. Rows with the same id and text count as
    one document. Different texts with the same id each get a row and share their edges. Rows with
    a null id have no edges and a null component.
    """
    return _compute_similarity_groups(
        _distinct_documents(docs.select("doc_id", "text")), width, threshold
    )


def similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return all edges of ``similarity_groups`` as doc_id, a smaller other_id and similarity.

    Documents with identical sets are not expanded into all pairs. Each duplicate gets one row, with
    similarity 1, pointing to the smallest id among them, which represents them in all other rows.
    """
    with scratch_tables(docs.sparkSession, "similarity") as store:
        join = _SimilarityJoin(
            _distinct_documents(docs.select("doc_id", "text")), width, threshold, store
        )
        members = join.members.withColumns(
            {"label": col("doc_id"), "outside": lit(True)}
        )
        edges = join.links(
            _assign_block_pair_tiles(members, store), spanning=False
        ).selectExpr(
            "greatest(node, other) AS doc_id",
            "least(node, other) AS other_id",
            "n_common / n_either AS similarity",
        )
        return checkpointed(
            edges.union(join.copies.withColumn("equal", lit(1.0))).distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each component of ``similarity_groups``.

    Rows are first deduplicated by id and text. Documents with no words or a null id are kept.
    """
    docs = _distinct_documents(docs)
    components = _compute_similarity_groups(docs, width, threshold)
    duplicates = components.filter("component_id < doc_id").select(
        "doc_id", lit(True).alias("is_copy")
    )
    rows = docs.select(row_struct(docs), col("doc_id").cast("long"))
    flagged = skew_aware_join(rows, duplicates, ["doc_id"], "row.text", "left")
    return flagged.filter(col("is_copy").isNull()).select("row.*")


def _distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text. Checking for unique ids first usually avoids shuffling texts."""
    ids_are_unique = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return docs if ids_are_unique else docs.dropDuplicates(["doc_id", "text"])


class _SimilarityJoin:
    """Materialized shingle ``sets``, duplicate edges (``copies``) and neighbourhood ``members``."""

    def __init__(self, docs: DataFrame, width: int, threshold: float, store: Store):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must lie in (0, 1]"
            )
        self._store = store
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.sets = store(profile_shingle_sets(docs, width, self._threshold))
        self._candidates = self.sets.filter(col("digest").isNotNull())
        duplicate_edges = store(_find_exact_duplicate_edges(self._candidates, store))
        self.copies = duplicate_edges.filter("node != other")
        representatives = duplicate_edges.filter("node = other").select(
            col("node").alias("doc_id")
        )
        distinct_sets = skew_aware_join(
            self._candidates, representatives, ["doc_id"], "digest"
        )
        self.members = store(
            _assign_neighbourhoods(distinct_sets, self._threshold, store)
        )

    def links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Find the edges in each tile. Sets are joined to their tile lists before being exploded."""
        join_keys = ["doc_id", "n_shingles"]
        tile_list = collect_list(struct("tile", "label", "leading")).alias("tiles")
        tiles_by_doc = self._store(tiles.groupBy(join_keys).agg(tile_list))
        sets_with_tiles = skew_aware_join(
            self._candidates, tiles_by_doc, join_keys, "digest"
        )
        members = sets_with_tiles.select(inline("tiles"), "n_shingles", "shared")
        edges = find_tile_edges(members, self._threshold, spanning)
        return edges.select("node", "other") if spanning else edges


def _compute_similarity_groups(
    docs: DataFrame, width: int, threshold: float
) -> DataFrame:
    with scratch_tables(docs.sparkSession, "similarity") as store:
        join = _SimilarityJoin(docs, width, threshold, store)
        large_neighbourhoods = store(
            _block_counts(join.members, "neighbourhood").filter("n_blocks > 1")
        )
        members = skew_aware_join(
            join.members, large_neighbourhoods, ["neighbourhood"], "doc_id", "left"
        )
        edges = store(join.links(_assign_initial_tiles(members), spanning=True))
        roots = connected_components(edges.union(join.copies), store)
        if not large_neighbourhoods.isEmpty():
            multi_block_members = members.dropna(subset="n_blocks").drop("n_blocks")
            tiles = _assign_block_pair_tiles(
                _with_component_membership(multi_block_members, roots, store), store
            )
            edges = store(join.links(tiles, spanning=True))
            roots = (
                roots
                if edges.isEmpty()
                else connected_components(roots.union(edges), store)
            )
        labelled = _with_component_labels(
            join.sets.select("doc_id", "n_shingles"), roots, "n_shingles"
        )
        return checkpointed(labelled.withColumnRenamed("label", "component_id"))


def _find_exact_duplicate_edges(sets: DataFrame, store: Store) -> DataFrame:
    """Return an edge (node, other) from each candidate to the smallest id with the same set."""
    digests = sets.select("digest", col("doc_id").alias("node"))
    representatives = store(digests.groupBy("digest").agg(F.min("node").alias("other")))
    return skew_aware_join(digests, representatives, ["digest"], "node").drop("digest")


def _assign_neighbourhoods(
    sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Assign documents to neighbourhoods, returning neighbourhood, doc_id, n_shingles and leading.

    Each size band spans a factor of two. A document is also indexed in the lower bands that could
    contain a match. Shingles with the same minimum doc_id form one neighbourhood, so near
    duplicates are compared a few times rather than once per shared shingle.
    """
    size = col("n_shingles")
    min_match_size = greatest(floor(size * float(threshold)), lit(1))
    postings = (
        sets.select(
            "doc_id", size, "n_leading", posexplode("rarest").alias("place", "shingle")
        )
        .withColumn(
            "band", explode(sequence(_size_band(min_match_size), _size_band(size)))
        )
        .select(
            xxhash64("shingle", "band").alias("key"),
            "doc_id",
            size,
            ((col("band") == _size_band(size)) & expr("place < n_leading")).alias(
                "leading"
            ),
        )
    )
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("first_holder"),
        F.max(when(col("leading"), _size_band(size))).alias("band"),
        count("*").alias("n_holders"),
    )
    candidate_keys = key_stats.filter("n_holders > 1 AND band IS NOT NULL").select(
        "key", xxhash64("first_holder", "band").alias("neighbourhood")
    )
    return (
        skew_aware_join(postings, store(candidate_keys), ["key"], "doc_id")
        .groupBy("neighbourhood", "doc_id", "n_shingles")
        .agg(bool_or("leading").alias("leading"))
    )


def _size_band(size: Column) -> Column:
    return floor(log2(size))


def _block_counts(members: DataFrame, *group_cols: str) -> DataFrame:
    total_weight = F.sum(col("n_shingles") + _ROW_WEIGHT)
    n_blocks = least(ceil(total_weight / SHINGLES_PER_BLOCK), ceil(count("*") / 2))
    return members.groupBy(*group_cols).agg(n_blocks.alias("n_blocks"))


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Use one tile for a small neighbourhood and two independent partitionings for a large one."""
    salted_tiles = [
        xxhash64(
            "neighbourhood",
            lit(salt),
            assign_group(col("n_blocks"), "doc_id", lit(salt)),
        )
        for salt in range(2)
    ]
    tiles = when(col("n_blocks") > 1, array(*salted_tiles)).otherwise(
        array("neighbourhood")
    )
    return members.withColumn("label", col("doc_id")).withColumn("tile", explode(tiles))


def _with_component_membership(
    members: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Add ``label`` and flag the members ``outside`` their neighbourhood's largest component."""
    labelled = store(_with_component_labels(members, roots, "neighbourhood"))
    component_sizes = labelled.groupBy("neighbourhood", "label").count()
    largest = component_sizes.groupBy("neighbourhood").agg(
        F.max(struct("count", "label")).alias("main")
    )
    joined = skew_aware_join(labelled, store(largest), ["neighbourhood"], "doc_id")
    return joined.withColumn("outside", col("label") != col("main.label"))


def _assign_block_pair_tiles(members: DataFrame, store: Store) -> DataFrame:
    """Assign a tile to each pair of blocks in a neighbourhood that could produce a new edge.

    Members of a block share one ``kind``, a bitmask of ``leading`` and ``outside``. A new edge
    requires each bit to be set on at least one of its endpoints.
    """
    members = members.withColumn("kind", expr("int(`leading`) + 2 * int(outside)"))
    blocks_by_kind = map_from_entries(collect_list(struct("kind", "n_blocks")))
    counts = _block_counts(members, "neighbourhood", "kind")
    counts = store(counts.groupBy("neighbourhood").agg(blocks_by_kind.alias("blocks")))
    block_id = col("kind") + 4 * assign_group(col("blocks")[col("kind")], "doc_id")
    other_block_id = col("other_kind") + 4 * col("other_block")
    tile = xxhash64(
        "neighbourhood",
        least(block_id, other_block_id),
        greatest(block_id, other_block_id),
    )
    return (
        skew_aware_join(members, counts, ["neighbourhood"], "doc_id")
        .select("*", explode("blocks").alias("other_kind", "n_other"))
        .filter(col("kind").bitwiseOR(col("other_kind")) == 3)
        .withColumn("other_block", explode(sequence(lit(0), col("n_other") - 1)))
        .withColumn("tile", tile)
    )


def _with_component_labels(
    rows: DataFrame, roots: DataFrame, salt_col: str
) -> DataFrame:
    """Add ``label``, the smallest id known to be connected to ``doc_id``."""
    labels = roots.select(col("node").alias("doc_id"), col("other").alias("label"))
    labelled = skew_aware_join(rows, labels, ["doc_id"], salt_col, "left")
    return labelled.withColumn("label", coalesce("label", "doc_id"))
