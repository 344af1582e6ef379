"""Compute the probability of reaching payment from each page before the session times out.

Observed transitions define an absorbing Markov chain over pages, with payment pages (success) and
session timeout (failure) as absorbing states. Spark aggregates the events into this chain, whose
size depends on the site's structure rather than its traffic. The absorption probabilities solve
``x = Qx + b``, where ``Q`` holds the transition probabilities between non-payment pages and ``b``
the probabilities of moving directly to payment.

The system is solved with the generalised conjugate residual (GCR) method (Eisenstat, Elman and
Schultz, 1983). The iteration count depends on the chain's structure, not on the time to absorption.
No page has more incoming than outgoing transitions, so weighting pages by their departure counts
guarantees progress in every iteration. A page with no path to payment has probability exactly 0.
"""

from collections import deque
from collections.abc import Sequence
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.operators.enrichment import PAYMENT, with_section
from clicktide.operators.joins import shuffle_partitions
from clicktide.operators.journeys import with_next_event
from clicktide.settings import SESSION_GAP_MS
from clicktide.storage.files import OwnedFolderRegistry
from clicktide.storage.workspace import materialize, unique_folder_path

# Edges or vectors up to this size are held as arrays on the driver; larger ones stay in DataFrames.
# The solver runs the same iterations either way.
IN_MEMORY_CHAIN_BYTES = 64 * 2**20

_TOLERANCE = 1e-11
_KEPT_DIRECTIONS = 30
_OVERHEAD_BYTES_PER_EDGE = 40
_OVERHEAD_BYTES_PER_PAGE = 8 * (2 * _KEPT_DIRECTIONS + 6)


def compute_payment_reach(
    events: DataFrame,
    pages: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    in_memory_bytes: int = IN_MEMORY_CHAIN_BYTES,
) -> DataFrame:
    """Return the ``event_count`` and ``reach_probability`` of each visited page."""
    successor = F.when(F.col("pause_ms") <= gap_ms, F.col("next_page_id")).alias(
        "successor"
    )
    page_events = with_next_event(events).where(F.col("page_id").isNotNull())
    transitions = materialize(page_events.groupBy("page_id", successor).count())
    probabilities = compute_reach_probabilities(
        transitions, pages.where(F.col("page_section") == PAYMENT), in_memory_bytes
    )

    visited_pages = with_section(
        transitions.groupBy("page_id").agg(F.sum("count").alias("event_count")), pages
    )
    probability = F.when(F.col("page_section") == PAYMENT, 1.0).otherwise(
        F.zeroifnull("chance")
    )
    return visited_pages.join(probabilities, "page_id", "left").select(
        "page_id", "event_count", probability.alias("reach_probability")
    )


def compute_reach_probabilities(
    transitions: DataFrame,
    goal_pages: DataFrame,
    in_memory_bytes: int = IN_MEMORY_CHAIN_BYTES,
) -> DataFrame:
    """Compute the probability (``chance``) of reaching a goal page.

    ``transitions`` holds a ``count`` for each ``page_id`` and ``successor`` pair.
    """
    # Drop self-loops, since they only delay the next transition to another state.
    edges = (
        transitions.join(goal_pages.select("page_id"), "page_id", "left_anti")
        .where(~F.col("page_id").eqNullSafe(F.col("successor")))
        .withColumn("departures", F.sum("count").over(Window.partitionBy("page_id")))
        .selectExpr("page_id", "successor", "departures", "count / departures AS share")
        .where(F.col("successor").isNotNull())
    )
    goal_flags = goal_pages.select(
        F.col("page_id").alias("successor"), F.lit(1.0).alias("pays")
    )
    edges = materialize(
        edges.join(goal_flags, "successor", "left").fillna({"pays": 0.0})
    )

    with ExitStack() as exit_stack:
        if (
            _estimate_memory_bytes(
                edges, ["page_id", "successor"], _OVERHEAD_BYTES_PER_EDGE
            )
            <= in_memory_bytes
        ):
            chain = InMemoryMarkovChain(edges)
        else:
            direct_probability = F.expr("sum(share * pays) AS direct")
            pages = materialize(
                edges.groupBy("page_id", "departures").agg(direct_probability)
            )
            pages_fit_in_memory = (
                _estimate_memory_bytes(pages, ["page_id"], _OVERHEAD_BYTES_PER_PAGE)
                <= in_memory_bytes
            )
            chain = (
                HybridMarkovChain(edges, pages)
                if pages_fit_in_memory
                else DistributedMarkovChain(edges, pages, exit_stack)
            )
        probability = F.greatest(F.least("value", F.lit(1.0)), F.lit(0.0))
        return chain.to_table(_solve(chain)).select(
            "page_id", probability.alias("chance")
        )


class InMemoryMarkovChain:
    """A Markov chain held in driver memory. Vectors are arrays with one value per source page."""

    def __init__(self, edges: DataFrame) -> None:
        self._spark = edges.sparkSession
        edge_table = edges.toArrow()
        self._page_ids = pc.unique(edge_table["page_id"])
        self._source = pc.index_in(edge_table["page_id"], self._page_ids).to_numpy()
        # Pages with no outgoing edges map to a sentinel index whose value is always 0.
        self._target = (
            pc.index_in(edge_table["successor"], self._page_ids)
            .fill_null(-1)
            .to_numpy()
        )
        self._share = edge_table["share"].to_numpy()
        self._weights = np.zeros(len(self._page_ids))
        self._weights[self._source] = edge_table["departures"].to_numpy()
        self.total_weight = self._weights.sum()
        self.direct = self._sum_by_page(edge_table["pays"].to_numpy())

    def keep(self, vectors: Sequence[np.ndarray]) -> None:
        """Do nothing, since unused arrays are garbage collected."""

    def minus_onward(self, vector: np.ndarray) -> np.ndarray:
        """Compute ``x - Qx``."""
        return vector - self._sum_by_page(np.append(vector, 0)[self._target])

    def combine(
        self, coefficients: Sequence[float], vectors: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a linear combination of ``vectors``."""
        return np.dot(coefficients, vectors)

    def products(self, vector: np.ndarray, others: Sequence[np.ndarray]) -> np.ndarray:
        """Return the weighted inner product of ``vector`` with each of ``others``."""
        return np.dot(others, self._weights * vector)

    def to_table(self, vector: np.ndarray) -> DataFrame:
        """Convert a vector to a DataFrame of ``page_id`` and ``value``."""
        return self._spark.createDataFrame(
            pa.table({"page_id": self._page_ids, "value": vector})
        )

    def _sum_by_page(self, successor_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._source, self._share * successor_values, len(self._page_ids)
        )


class HybridMarkovChain(InMemoryMarkovChain):
    """A Markov chain with driver-side vectors and distributed edges, for few pages but many edges.

    The edges are materialized once, partitioned by page, so each iteration needs no shuffle and
    collects one sum per page.
    """

    def __init__(self, edges: DataFrame, pages: DataFrame) -> None:
        self._spark = edges.sparkSession
        page_table = pages.toArrow()
        self._page_ids = page_table["page_id"]
        self._weights = page_table["departures"].to_numpy().astype(float)
        self.total_weight = self._weights.sum()
        self.direct = page_table["direct"].to_numpy()
        page_indices = self.to_table(np.arange(len(page_table))).withColumnRenamed(
            "value", "page"
        )
        indexed_edges = _index_edges(edges, F.broadcast(page_indices))
        self._links = materialize(
            indexed_edges.repartition(shuffle_partitions(edges), "page")
        )

    def minus_onward(self, vector: np.ndarray) -> np.ndarray:
        """Compute ``x - Qx``."""
        values = pa.table({"target": np.arange(len(vector)), "value": vector})
        joined = self._links.join(
            F.broadcast(self._spark.createDataFrame(values)), "target"
        )
        sums = (
            joined.groupBy("page").agg(F.expr("sum(share * value) AS onward")).toArrow()
        )
        return vector - np.bincount(sums["page"], sums["onward"], len(vector))


class DistributedMarkovChain:
    """A Markov chain whose vectors are named columns of a DataFrame with one row per page.

    Each iteration writes that DataFrame once and discards the previous copy. The edges are cached
    and are not reshuffled.
    """

    def __init__(
        self, edges: DataFrame, pages: DataFrame, exit_stack: ExitStack
    ) -> None:
        self._pages = materialize(
            pages.withColumn("page", F.monotonically_increasing_id())
        )
        indexed_edges = materialize(_index_edges(edges, self._pages))
        self._links = indexed_edges.repartition(
            shuffle_partitions(edges), "target"
        ).persist()
        exit_stack.callback(self._links.unpersist)
        self._table = self._pages.drop("page_id")
        self.direct = "direct"
        self.total_weight = self._table.agg(F.sum("departures")).first()[0]
        self._names = (f"vector_{index}" for index in count())
        self._own_folders = OwnedFolderRegistry(edges.sparkSession)
        self._folder = None

    def keep(self, vectors: Sequence[str]) -> None:
        """Drop all vector columns except ``vectors``."""
        self._table = self._table.selectExpr("page", "departures", *vectors)

    def minus_onward(self, vector: str) -> str:
        """Compute ``x - Qx`` as a new column and return its name."""
        spark = self._table.sparkSession
        output_col = next(self._names)
        values = self._table.selectExpr("page AS target", f"{vector} AS value")
        joined = self._links.join(values.hint("shuffle_hash"), "target")
        sums = joined.groupBy("page").agg(F.expr(f"sum(share * value) AS {output_col}"))
        table = self._table.join(sums.hint("shuffle_hash"), "page", "left")
        table = table.withColumn(output_col, F.col(vector) - F.zeroifnull(output_col))
        folder = self._own_folders.claim(unique_folder_path(spark, "vectors"))
        table.write.option("parquet.enable.dictionary", False).parquet(folder)
        self._own_folders.discard(self._folder)
        self._table, self._folder = (
            spark.read.schema(table.schema).parquet(folder),
            folder,
        )
        return output_col

    def combine(self, coefficients: Sequence[float], vectors: Sequence[str]) -> str:
        """Add a linear combination of ``vectors`` as a new column and return its name."""
        terms = [
            f"{coefficient:.17e}D * {vector}"
            for coefficient, vector in zip(coefficients, vectors)
        ]
        output_col = next(self._names)
        self._table = self._table.withColumn(output_col, F.expr(" + ".join(terms)))
        return output_col

    def products(self, vector: str, others: Sequence[str]) -> np.ndarray:
        """Return the weighted inner product of ``vector`` with each of ``others``."""
        sum_exprs = [f"sum(departures * {vector} * {other})" for other in others]
        return np.array(self._table.selectExpr(*sum_exprs).first()[:])

    def to_table(self, vector: str) -> DataFrame:
        """Convert a vector to a DataFrame of ``page_id`` and ``value``."""
        values = self._table.selectExpr("page", f"{vector} AS value")
        return self._pages.join(values, "page").select("page_id", "value")


def _estimate_memory_bytes(
    df: DataFrame, id_cols: Sequence[str], overhead_bytes: int
) -> int:
    """Estimate memory usage from the byte lengths of ``id_cols`` plus a fixed per-row overhead."""
    return (
        df.agg(F.sum(sum(map(F.octet_length, id_cols)) + overhead_bytes)).first()[0]
        or 0
    )


def _index_edges(edges: DataFrame, page_indices: DataFrame) -> DataFrame:
    """Return ``page``, ``target`` and ``share`` for edges whose endpoints both have an index."""
    targets = page_indices.selectExpr("page_id AS successor", "page AS target")
    joined = edges.join(targets, "successor").join(
        page_indices.select("page_id", "page"), "page_id"
    )
    return joined.select("page", "target", "share")


def _solve(chain: InMemoryMarkovChain | DistributedMarkovChain) -> np.ndarray | str:
    """Solve ``(I - Q)x = b`` with truncated GCR.

    Each search direction is the residual, adjusted so that its image under ``I - Q`` is orthogonal
    to the images of the recent directions.

    The expected number of visits to a page never exceeds its departure count. The departure-weighted
    residual therefore bounds the error of every probability and serves as the stopping criterion.
    """
    residual = chain.direct
    solution = chain.combine([0.0], [chain.direct])
    directions = deque(maxlen=_KEPT_DIRECTIONS)
    direction_images = deque(maxlen=_KEPT_DIRECTIONS)
    while chain.total_weight * chain.products(residual, [residual])[0] > _TOLERANCE**2:
        chain.keep([solution, residual, *directions, *direction_images])
        residual_image = chain.minus_onward(residual)
        image_norm_sq, *projections = chain.products(
            residual_image, [residual_image, *direction_images]
        )
        coefficients = np.array([1.0, *np.negative(projections)])
        ortho_image = chain.combine(coefficients, [residual_image, *direction_images])
        ortho_norm_sq, residual_dot = chain.products(
            ortho_image, [ortho_image, residual]
        )
        if ortho_norm_sq < image_norm_sq * np.finfo(float).eps:
            # Orthogonalisation left only rounding error, so discard the directions and restart.
            directions.clear()
            direction_images.clear()
            continue
        directions.append(
            chain.combine(coefficients / ortho_norm_sq**0.5, [residual, *directions])
        )
        direction_images.append(chain.combine([ortho_norm_sq**-0.5], [ortho_image]))
        solution = chain.combine(
            [1.0, residual_dot / ortho_norm_sq**0.5], [solution, directions[-1]]
        )
        residual = chain.combine(
            [1.0, -residual_dot / ortho_norm_sq], [residual, ortho_image]
        )
    return solution
