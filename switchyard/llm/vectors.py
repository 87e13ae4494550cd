"""Near duplicates among embeddings through an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.components import components, local_roots
from switchyard.operators.materialize import settle

# Vectors that codebooks and the search radius are fitted on at most.
SAMPLE_ROWS = 20_000
# Vectors of a cell compared at once with its visitors.
BLOCK_ROWS = 1024
MAX_CODES = 1024


class MultiIndex:
    """Two codebooks, one for each half of a unit vector. A cell is a pair of codes.

    ``reach`` is how costly a cell may be to be visited from a vector: the sum
    over both halves of the squared distance to the border between the vector's
    own code region and the cell's. No vector within distance r lies in a cell
    that costs more than r squared, and most lie far below that.
    """

    def __init__(self, sample: np.ndarray, codes: int, min_cosine: float, recall: float, seed: int = 5):
        self.half = sample.shape[1] // 2
        self.books = [_codebook(part, codes, seed) for part in self.halves(sample)]
        # Of two vectors within distance r, one reaches the other's cell at half of r squared.
        self.reach = min(1 - min_cosine, self._reach(sample, min_cosine, recall, seed)) + 1e-9

    def _reach(self, sample: np.ndarray, min_cosine: float, recall: float, seed: int) -> float:
        """The cost within which vectors find ``recall`` of made-up partners at exactly ``min_cosine``.

        Every sampled vector counts alike, however many links it has, so a dense
        group can't set the cost for all others. Partners lie in directions of
        any kind, and in those in which the sampled vectors differ.
        """
        made = np.random.default_rng(seed)
        starts = np.resize(made.permutation(len(sample)), SAMPLE_ROWS)
        costs = [[], []]
        for at in range(0, SAMPLE_ROWS, BLOCK_ROWS):
            own = sample[starts[at : at + BLOCK_ROWS]]
            one, other = sample[made.integers(len(sample), size=(2, len(own)))]
            _, border = self.locate(own)
            for found, away in zip(costs, (made.normal(size=own.shape), one - other), strict=True):
                homes, _ = self.locate(_partners(own, away, min_cosine))
                rows = np.arange(len(own))
                found.append(border[0][rows, homes[:, 0]] + border[1][rows, homes[:, 1]])
        return max(float(np.quantile(np.concatenate(found), recall)) for found in costs)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each vector's own cell, and for each half the cost of every code."""
        homes, costs = [], []
        for part, book in zip(self.halves(vectors), self.books, strict=True):
            squares = np.maximum(0, (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1))
            home = squares.argmin(1)
            apart = np.sqrt(((book[home][:, None] - book[None]) ** 2).sum(2))
            border = (squares - squares[np.arange(len(part)), home][:, None]) / np.maximum(2 * apart, 1e-12)
            border[np.arange(len(part)), home] = 0
            homes.append(home)
            costs.append(border**2)
        return np.column_stack(homes), costs

    def cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cells in order of cost, given one vector's costs by half, until they exceed ``reach``."""
        order = first.argsort(kind="stable"), second.argsort(kind="stable")
        waiting = [(first[order[0][0]] + second[order[1][0]], 0, 0)]
        while waiting:
            cost, i, j = heapq.heappop(waiting)
            if cost > self.reach:
                return
            yield int(order[0][i]), int(order[1][j])
            if j + 1 < len(second):
                heapq.heappush(waiting, (first[order[0][i]] + second[order[1][j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(waiting, (first[order[0][i + 1]] + second[order[1][0]], i + 1, 0))


def _partners(vectors: np.ndarray, away: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors at ``cosine`` from ``vectors``, turned towards ``away``."""
    away = away - (away * vectors).sum(1, keepdims=True) * vectors
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + (1 - cosine**2) ** 0.5 * away


def _codebook(part: np.ndarray, codes: int, seed: int, rounds: int = 10) -> np.ndarray:
    """Centers of ``part`` by Lloyd's algorithm, started from random different rows."""
    rows = np.unique(part, axis=0)
    book = rows[np.random.default_rng(seed).permutation(len(rows))[:codes]].copy()
    for _ in range(rounds):
        near = ((book**2).sum(1) - 2 * part @ book.T).argmin(1)
        counts = np.bincount(near, minlength=len(book))
        sums = np.stack([np.bincount(near, column, len(book)) for column in part.T], axis=1)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def _unit(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_numpy()).astype(np.float64)
    stacked /= np.abs(stacked).max(1, keepdims=True)  # squares of very large or small components stay finite
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _compare(index: MultiIndex, min_cosine: float):
    """Links of each cell's members with its visitors: counts for every vector, and enough links to connect them."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in rows.groupby(["label", "first", "second", "member_part", "visitor_part"], sort=False):
            members = cell[cell.as_member]
            visitors = cell[~cell.as_member]
            if not len(members) or not len(visitors):
                continue
            inner, outer = _unit(members.embedding), _unit(visitors.embedding)
            v, m = np.nonzero(outer @ inner.T >= min_cosine)
            other = visitors.rep.to_numpy()[v] != members.rep.to_numpy()[m]
            v, m = v[other], m[other]
            if not len(v):
                continue
            homes, _ = index.locate(outer)
            _, costs = index.locate(inner)
            # A member that doesn't visit its visitor's cell learns of the link here.
            unseen = costs[0][m, homes[v, 0]] + costs[1][m, homes[v, 1]] > index.reach
            sizes = visitors["size"].to_numpy(), members["size"].to_numpy()
            ids, place = np.unique(np.concatenate([visitors.rep, members.rep]), return_inverse=True)
            pv, pm = place[v], place[len(visitors) + m]
            count = np.bincount(pv, sizes[1][m], len(ids)) + np.bincount(pm[unseen], sizes[0][v[unseen]], len(ids))
            root = local_roots(len(ids), pv, pm)
            linked = np.union1d(pv, pm)
            found.append(pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "n": count[linked].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": [], "n": []}).astype("int64")

    return links


def embedding_groups(vectors: DataFrame, min_cosine: float = 0.98, recall: float = 0.999, id_col: str = "vec_id",
                     vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row:
    the number of other rows linked directly, the smallest id reachable by links,
    and whether that is the row's own.

    Equal vectors of a label are one class and are never paired. Each half of a
    vector has a codebook of its own, and pairs of codes are the index's cells.
    A vector visits cells from the nearest on until the cost within which
    ``recall`` of partners at exactly ``min_cosine`` lie, made up around sampled
    vectors, and its exact cosine with the members decides. A link is found if either of its vectors visits the
    other's cell. Only the codebooks and that cost come from a sample, of at
    most ``SAMPLE_ROWS`` classes; every vector is indexed and searched.

    Vectors that are null, empty or zero, hold a null or non-finite component, or
    have no label link with nothing, nor do vectors of different length. Rows
    that repeat an id count as rows of their own in ``n_links``. An empty table
    gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("embedding"),
                          F.col(label_col).cast("string").alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes, (count,) = settle(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("size"))
        .withColumn("label", F.concat_ws(":", F.size("embedding"), "label")), F.count("*"))
    found = _class_links(classes, count, min_cosine, recall)
    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    grouped = components(found.select("a", "b"))
    labelled = (
        classes.join(counts, classes["rep"] == counts["a"], "left").join(grouped, classes["rep"] == grouped["node"], "left")
        .select(F.col("label").alias("class_label"), F.col("embedding").alias("class_vector"),
                (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component")))
    key = F.when(usable, F.concat_ws(":", F.size("embedding"), "label"))
    placed = rows.join(labelled, (key == labelled["class_label"]) & (rows["embedding"] == labelled["class_vector"]), "left")
    component = F.coalesce("component", "vec_id")
    return placed.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _class_links(classes: DataFrame, count: int, min_cosine: float, recall: float) -> DataFrame:
    """Links among classes, searched separately for each length of vector."""
    spark, found = classes.sparkSession, None
    lengths = [r["n"] for r in classes.select(F.size("embedding").alias("n")).distinct().collect()]
    for length in sorted(lengths):
        alike = classes.where(F.size("embedding") == length)
        sample = alike.orderBy(F.xxhash64("rep")).limit(SAMPLE_ROWS).select("embedding").toPandas()
        codes = int(min(MAX_CODES, max(1, (count / 200) ** 0.5)))
        index = MultiIndex(_unit(sample.embedding), codes, min_cosine, recall)
        links = _search(alike, index, min_cosine)
        found = links if found is None else found.union(links)
    if found is None:
        found = spark.createDataFrame([], "a long, b long, n long")
    return settle(found)[0]


def _search(classes: DataFrame, index: MultiIndex, min_cosine: float) -> DataFrame:
    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at : at + BLOCK_ROWS]
                homes, (first, second) = index.locate(_unit(part.embedding))
                visits = [list(index.cells(a, b)) for a, b in zip(first, second, strict=True)]
                visiting = part.loc[part.index.repeat([len(v) for v in visits])].copy()
                visiting[["first", "second"]] = np.array([cell for v in visits for cell in v]).reshape(-1, 2)
                at_home = part.copy()
                at_home[["first", "second"]] = homes
                yield pd.concat([at_home.assign(as_member=True), visiting.assign(as_member=False)])

    schema = "label string, embedding array<float>, rep long, size long, first int, second int, as_member boolean"
    cell = ["label", "first", "second"]
    visits, _ = settle(classes.mapInPandas(visit, schema))
    parts = visits.groupBy(cell).agg(
        F.ceil(F.count_if("as_member") / BLOCK_ROWS).alias("member_parts"),
        F.ceil(F.count_if(~F.col("as_member")) / BLOCK_ROWS).alias("visitor_parts"))
    own = F.xxhash64("rep")
    dealt = visits.join(parts, cell).select(
        *visits.columns, F.pmod(own, F.when(F.col("as_member"), F.col("member_parts")).otherwise(F.col("visitor_parts"))).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("as_member"), F.col("visitor_parts")).otherwise(F.col("member_parts")) - 1)).alias("other"))
    blocks = dealt.select(
        *visits.columns, F.when(F.col("as_member"), F.col("part")).otherwise(F.col("other")).alias("member_part"),
        F.when(F.col("as_member"), F.col("other")).otherwise(F.col("part")).alias("visitor_part"))
    tasks = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 8
    task = F.pmod(F.xxhash64(*cell, "member_part", "visitor_part"), F.lit(tasks))
    return blocks.groupBy(task.alias("task")).applyInPandas(_compare(index, min_cosine), "a long, b long, n long")
