"""Connected components of a graph that is too large for one machine.

Two steps alternate until every component is a star around its smallest node, as in the large-star
and small-star algorithm of Kiveris et al. (2014). Neither step adds edges. The small-star step runs
on groups of about a million edges, and fully contracts the components within each group.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from wreckoner.llm.columns import assign_group
from wreckoner.operators.skew import skew_aware_join
from wreckoner.runtime import register_module_by_value
from wreckoner.sources.storage import Store

register_module_by_value(__name__)

LINKS = "node long, other long"
LINKS_PER_GROUP = 1_000_000


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Reduce edges (node, other) to one from each node to the smallest node in its component.

    The smallest nodes themselves get no row. ``store`` truncates the lineage between iterations.
    """
    while True:
        links = store(links.mapInArrow(_contract_batches, LINKS))
        n_groups = max(ceil(links.count() / LINKS_PER_GROUP), 1)
        grouped = links.withColumn("group", assign_group(n_groups, "node")).groupBy(
            "group"
        )
        links = store(grouped.applyInArrow(_contract, LINKS))
        if n_groups == 1 or _is_star_forest(links):
            return links
        parents = links.groupBy(col("node").alias("other")).agg(
            F.min("other").alias("parent")
        )
        with_parents = skew_aware_join(links, store(parents), ["other"], "node", "left")
        links = with_parents.select("node", coalesce("parent", "other").alias("other"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.select(
        posexplode(array("other", "node")).alias("is_larger", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("n")
    )
    return nodes.filter("is_larger = 1 AND n > 1").isEmpty()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch to one edge per node, so high-degree nodes do not skew the shuffle."""
    for batch in batches:
        yield from _contract(pa.table(batch)).to_batches()


def _contract(links: pa.Table) -> pa.Table:
    """Replace each connected component of ``links`` with a star around its smallest node."""
    nodes, endpoints = np.unique([links["node"], links["other"]], return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "other": nodes[root[is_leaf]]})
