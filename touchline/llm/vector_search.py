"""Exact top-k search by inner product with M-trees.

Vectors get one more component that gives them all the same length; the
highest inner product is then the nearest by Euclidean distance, which is a
metric. Each tree indexes a region of at most some ten thousand vectors, in
pages. A page has a centre; its entries keep their distance to that centre and,
for pages below, the radius that covers them. A search opens the most promising
page first. By the triangle inequality, the stored distances rule out most
entries before their own distance is computed.

Queries first search the tree of their own region. The k-th best score found
there bounds what the others can add, and only those within it are searched.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.storage import stored

TREE_ROWS = 20_000
MAX_TREES = 20_000
#: Entries of a page; a fuller one is split into pages about half as full, at most ``MAX_FANOUT`` at once.
PAGE_ROWS = 512
MAX_FANOUT = 128
#: Queries that search one copy of a tree.
QUERY_ROWS = 5_000
FOUND = "query_row long, query_id long, vec_id long, score long"
PAGES = "tree int, page int, leaf boolean, centre array<double>, members array<long>, vectors array<double>, to_centre array<double>, radii array<double>"


def whole_numbers(vector: str) -> Column:
    """floor(256 x) of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256))


def usable(vector: str) -> Column:
    """Neither null nor with a null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """With the component that makes every vector as long as the longest."""
    return np.c_[vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))]


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(1))


def build_pages(ids: np.ndarray, points: np.ndarray) -> list[tuple]:
    """Pages of one tree, the root first: (leaf, centre, members, vectors, distances to the centre, radii)."""
    pages: list[tuple | None] = [None]
    todo = [(0, np.arange(len(ids)), points.mean(0))]
    while todo:
        page, own, centre = todo.pop()
        if len(own) <= PAGE_ROWS:
            pages[page] = (True, centre, ids[own], points[own], _distances(points[own], centre), np.zeros(len(own)))
            continue
        fanout = min(-(-2 * len(own) // PAGE_ROWS), MAX_FANOUT)
        seeds = points[own[np.linspace(0, len(own) - 1, fanout).astype(int)]]
        nearest = ((seeds**2).sum(1) - 2 * points[own] @ seeds.T).argmin(1)
        parts = [own[nearest == s] for s in range(fanout)]
        if max(map(len, parts)) == len(own):  # equal vectors, which no centre tells apart
            parts = np.array_split(own, fanout)
        parts = [p for p in parts if len(p)]
        centres = np.array([points[p].mean(0) for p in parts])
        radii = np.array([_distances(points[p], c).max() for p, c in zip(parts, centres)])
        children = np.arange(len(pages), len(pages) + len(parts))
        pages += [None] * len(parts)
        pages[page] = (False, centre, children, centres, _distances(centres, centre), radii)
        todo += zip(children, parts, centres)
    return pages


def search_pages(pages: list[tuple], query: np.ndarray, query_id: int, k: int, longest: float, floor: float = -np.inf) -> list[tuple[int, int]]:
    """The k best (score, id) of a tree, ties to smaller ids; scores below ``floor`` may be left out."""
    point, length, best, order = np.r_[query, 0.0], float(query @ query), [], count()
    reach = lambda score: np.sqrt(max(length + longest - 2 * score, 0)) * (1 + 1e-9) + 1e-6
    limit = np.inf if floor == -np.inf else reach(floor)
    heap = [(0.0, next(order), 0, float(np.sqrt(((point - pages[0][1]) ** 2).sum())))]
    while heap:
        bound, _, page, from_query = heapq.heappop(heap)
        if bound > limit:
            break
        leaf, _, members, vectors, to_centre, radii = pages[page]
        near = np.flatnonzero(np.abs(from_query - to_centre) - radii <= limit)
        if not leaf:
            distance = _distances(vectors[near], point)
            for at, d in zip(near, distance):
                if d - radii[at] <= limit:
                    heapq.heappush(heap, (max(d - radii[at], 0.0), next(order), int(members[at]), float(d)))
            continue
        scores = (vectors if len(near) == len(members) else vectors[near]) @ point
        if len(best) == k:
            near, scores = near[scores >= best[-1][0]], scores[scores >= best[-1][0]]
        best += [(int(s), int(i)) for s, i in zip(scores, members[near]) if i != query_id]
        best = sorted(best, key=lambda b: (-b[0], b[1]))[:k]
        if len(best) == k:
            limit = min(limit, reach(best[-1][0]))
    return best


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)


def _build(longest: float):
    def run(rows: pa.Table) -> pa.Table:
        pages = build_pages(rows["vec_id"].to_numpy(), _lifted(_matrix(rows["vector"]), longest))
        tree = rows["tree"][0].as_py()
        return pa.table([[tree] * len(pages), range(len(pages)), *([np.ravel(p[i]) if i else p[0] for p in pages] for i in range(6))],
                        pa.schema([("tree", pa.int32()), ("page", pa.int32()), ("leaf", pa.bool_()), ("centre", pa.list_(pa.float64())), ("members", pa.list_(pa.int64())),
                                   *((n, pa.list_(pa.float64())) for n in ("vectors", "to_centre", "radii"))]))

    return run


def _search(k: int, longest: float):
    schema = pa.schema([(n, pa.int64()) for n in ("query_row", "query_id", "vec_id", "score")])

    def run(pages: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(pages) and len(queries):
            columns = [pages.sort_by("page")[c].combine_chunks() for c in ("leaf", "centre", "members", "vectors", "to_centre", "radii")]
            tree = [(leaf.as_py(), c.values.to_numpy(), m.values.to_numpy(), v.values.to_numpy().reshape(len(m.values), -1), t.values.to_numpy(), r.values.to_numpy())
                    for leaf, c, m, v, t, r in zip(*columns)]
            for row, query_id, vector, floor in zip(*(queries[c].to_pylist() for c in ("query_row", "query_id", "vector", "floor"))):
                best = search_pages(tree, np.array(vector, np.float64), query_id, k, longest, -np.inf if floor is None else floor)
                found += [(row, query_id, i, s) for s, i in best]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 4, schema=schema)

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the highest inner product to each query.

    ``vectors`` has vec_id and vector, whole numbers whose products stay below
    2**53. Queries are rows for which ``is_query`` holds; their candidates are
    the rows of all other ids with as many components. Ties go to the smaller
    vec_id. Repeated rows count once; rows without an id or a vector take no
    part. An empty table gives an empty result.
    """
    rows = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    # Of equal vectors, only the k + 1 smallest ids can be among the k best of any query.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    queries = stored(rows.where(is_query).select(F.monotonically_increasing_id().alias("query_row"), F.col("vec_id").alias("query_id"), "vector"), "search-queries")
    points = stored(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "search-vectors")
    parts = []
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    for size, n, longest in points.groupBy(F.size("vector").alias("size")).agg(F.count("*"), F.max(square)).collect():
        own, asked = (df.where(F.size("vector") == size) for df in (points, queries))
        parts.append(_nearest(own, asked, k, n, float(longest)))
    if not parts:
        parts = [queries.select("query_row", "query_id", F.lit(0).cast("long").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nearest(points: DataFrame, queries: DataFrame, k: int, n: int, longest: float) -> DataFrame:
    rows_each = max(TREE_ROWS, n // MAX_TREES)
    regions = min(-(-4 * n // rows_each), MAX_TREES)
    seeds = np.array([r.vector for r in points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(regions).select("vector").collect()], np.float64)

    @F.arrow_udf("int")
    def region(vector: pa.Array) -> pa.Array:
        return pa.array(((seeds**2).sum(1) - 2 * _matrix(vector) @ seeds.T).argmin(1) if len(vector) else [], pa.int32())

    placed = stored(points.withColumn("region", region("vector")), "search-regions")
    # A region too full for one tree is dealt out to several.
    first, trees = 0, []
    for r, held in placed.groupBy("region").count().orderBy("region").collect():
        trees.append((r, first, parts := -(-held // rows_each)))
        first += parts
    numbered = F.broadcast(points.sparkSession.createDataFrame(trees, "region int, first int, parts int"))
    tree = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int")
    pages = stored(placed.join(numbered, "region").select(tree.alias("tree"), "vec_id", "vector").groupBy("tree").applyInArrow(_build(longest), PAGES), "search-pages")
    roots = pages.where("page = 0").select("tree", "centre", F.array_max(F.zip_with("to_centre", "radii", lambda d, r: d + r)).alias("radius")).collect()
    centres, radii, numbers = np.array([r.centre for r in roots]), np.array([r.radius for r in roots]), np.array([r.tree for r in roots])

    def routed(home: bool):
        @F.arrow_udf("array<int>")
        def run(vector: pa.Array, floor: pa.Array) -> pa.Array:
            out = []
            for query, least in zip(_matrix(vector), floor.to_pylist()):
                distance = _distances(centres, np.r_[query, 0.0])
                own = int(distance.argmin())
                limit = np.inf if least is None else np.sqrt(max(query @ query + longest - 2 * least, 0)) * (1 + 1e-9) + 1e-6
                out.append([int(numbers[own])] if home else [int(t) for t in numbers[(distance - radii <= limit) & (numbers != numbers[own])]])
            return pa.array(out, pa.list_(pa.int32()))

        return run

    def search(asked: DataFrame, home: bool) -> DataFrame:
        sent = stored(asked.withColumn("trees", routed(home)("vector", "floor")), "search-routes")
        sent = sent.select("query_row", "query_id", "vector", "floor", F.explode("trees").alias("tree"))
        # A tree is copied only as often as its own queries need; one without queries stays where it is.
        blocks = F.broadcast(sent.groupBy("tree").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks")))
        asking = sent.join(blocks, "tree").withColumn("block", F.pmod(F.xxhash64("query_row"), "blocks").cast("int"))
        copies = pages.join(blocks, "tree").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return copies.select(*pages.columns, "block").groupBy("tree", "block").cogroup(asking.groupBy("tree", "block")).applyInArrow(_search(k, longest), FOUND)

    near = stored(search(queries.withColumn("floor", F.lit(None).cast("long")), True), "search-home")
    floors = near.groupBy("query_row").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    return near.unionByName(search(queries.join(floors, "query_row", "left"), False))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable("embedding"))
    return nearest(vectors.select("vec_id", whole_numbers("embedding").alias("vector")), F.col("vec_id") % 50 == 0, 5)
