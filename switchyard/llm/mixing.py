"""Mixing sources to target weights, dealt out exactly among output shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.text import word_count
from switchyard.operators.materialize import settle

WEIGHTS = (5.0, 2.0, 1.0)
# A document with more than this share of its source's target is decided on its own.
LARGE_SHARE = 0.04


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on ``keys`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``source, source_size, target`` for rows ``source, source_size``.

    Weights repeat over the sources in code point order, null last, and share
    out the sum of all sizes. No source gets more than ``max_repeats`` times its
    size; the excess goes to the others by weight. Sorted by how soon they
    reach that limit, the limited sources come first, so running sums give the
    share per unit of weight that is left for the rest.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.select(
        "source", "source_size",
        F.get(F.array(*[F.lit(w) for w in weights]), (F.row_number().over(everything) - 1) % len(weights)).alias("weight"),
    ).withColumn("limit_share", F.col("source_size") * max_repeats / F.col("weight"))
    by_limit = Window.orderBy("limit_share", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = (total - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    shared = weighed.withColumn("share", share)
    # The share falls along this order once the limit no longer binds, so the largest one that fits is the common one.
    common = F.max(F.when(F.col("share") <= F.col("limit_share"), F.col("share"))).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    limit = (F.col("source_size") * max_repeats).cast("double")
    return shared.withColumn("common", common).select(
        "source", "source_size", F.least(limit, F.col("common") * F.col("weight")).alias("target"))


def _split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal whole block quotas (``source, blocks``) out among shards: ``source, shard, blocks``.

    A tree over the shards halves them level by level. At each node the blocks
    for the left half are drawn without replacement from all the node's blocks,
    source after source, so their counts follow a multivariate hypergeometric
    distribution and add up exactly. A node is one row with a count per source.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct("source", "blocks"))).alias("held")).select(
        "held", F.lit(0).alias("first"), F.lit(shards).alias("last"))
    for _ in range((shards - 1).bit_length()):
        middle = F.floor((F.col("first") + F.col("last")) / 2).cast("int")
        total = F.aggregate("held", F.lit(0).cast("long"), lambda n, s: n + s["blocks"])
        wanted = F.floor(total * (middle - F.col("first")) / (F.col("last") - F.col("first"))).cast("long")

        def draw(state: Column, block: Column, source: Column) -> Column:
            taken = (_uniform(F.lit(seed), F.col("first"), F.col("last"), source, block) * state["rest"]
                     < state["wanted"]).cast("long")
            return F.struct((state["drawn"] + taken).alias("drawn"), (state["wanted"] - taken).alias("wanted"),
                            (state["rest"] - 1).alias("rest"))

        def visit(state: Column, held: Column) -> Column:
            start = F.struct(F.lit(0).cast("long").alias("drawn"), state["wanted"].alias("wanted"), state["rest"].alias("rest"))
            blocks = F.when(held["blocks"] > 0, F.sequence(F.lit(1).cast("long"), held["blocks"])).otherwise(
                F.array().cast("array<bigint>"))
            end = F.aggregate(blocks, start, lambda s, b: draw(s, b, held["source"]))
            return F.struct(end["wanted"].alias("wanted"), end["rest"].alias("rest"),
                            F.concat(state["left"], F.array(end["drawn"])).alias("left"))

        begin = F.struct(wanted.alias("wanted"), total.alias("rest"), F.array().cast("array<bigint>").alias("left"))
        drawn = nodes.where("last - first > 1").withColumn("left", F.aggregate("held", begin, visit, lambda s: s["left"]))
        left = F.zip_with("held", "left", lambda h, n: F.struct(h["source"].alias("source"), n.alias("blocks")))
        right = F.zip_with("held", "left", lambda h, n: F.struct(h["source"].alias("source"), (h["blocks"] - n).alias("blocks")))
        halves = drawn.select(F.explode(F.array(
            F.struct(left.alias("held"), F.col("first"), middle.alias("last")),
            F.struct(right.alias("held"), middle.alias("first"), F.col("last")))).alias("half")).select("half.*")
        nodes, _ = settle(halves.union(nodes.where("last - first = 1")))
    return nodes.select(F.explode("held").alias("held"), F.col("first").alias("shard")).select("held.*", "shard")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = 3, shards: int = 64,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, and into which output shards.

    Returns ``doc_id, size, source, source_size, target, copies, taken, shards``,
    one row per input row. ``size`` is the text's number of words, ``target`` the
    words wanted of its source (see ``source_targets``), ``taken`` is
    ``copies * size``, and ``shards`` names a shard for each copy. Documents are
    taken whole, in a random order that depends on ``seed``, ids and texts
    alone: as many full passes as the target holds, then a part of one. There,
    large documents are drawn with the chance of any other and the smaller ones
    fill what is left, so a source misses its target by half a small document.

    Each source's order is cut into blocks, by hash; shards get exact quotas of
    blocks and draw disjoint ones. Null and empty texts have size 0 and are
    taken once for each full pass. Rows that repeat an id are taken
    independently if their texts differ and alike if not. Null is a source of
    its own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, _ = settle(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw")))
    sources, _ = settle(source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats))
    sources = sources.select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("passes"),
    ).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    large = F.col("size") > LARGE_SHARE * F.col("target")
    chosen = _uniform(F.col("draw"), F.lit("large")) * F.col("source_size") < F.col("rest")
    ordered = rows.join(sources, rows["source"].eqNullSafe(sources["of_source"])).drop("of_source").withColumn(
        "block", F.when(~large, 1).when(chosen, 0).otherwise(2) * buckets + F.pmod("draw", F.lit(buckets)))

    up_to_here = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        ordered.groupBy("source", "block")
        .agg(F.sum("size").alias("words"), F.first("passes").alias("passes"), F.first("rest").alias("rest"))
        .withColumn("start", F.coalesce(F.sum("words").over(up_to_here), F.lit(0)))
        .withColumn("draws", F.col("passes") + (F.col("start") < F.col("rest")).cast("long"))
        .withColumn("first_draw", F.coalesce(F.sum("draws").over(up_to_here), F.lit(0))))
    blocks, _ = settle(blocks.select("source", "block", "start", "draws", "first_draw"))
    quotas = _split_quotas(blocks.groupBy("source").agg(F.sum("draws").alias("blocks")), shards, seed)
    dealt = _deal_blocks(blocks, quotas, seed)

    dealt = dealt.select(F.col("source").alias("in_source"), F.col("block").alias("in_block"), "start", "block_shards")
    within = Window.partitionBy("source", "block").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ordered.join(dealt, ordered["source"].eqNullSafe(dealt["in_source"]) & (ordered["block"] == dealt["in_block"]))
    place = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    copies = (F.col("passes") + (place + F.col("size") / 2 < F.col("rest")).cast("long")).cast("int")
    return placed.withColumn("copies", copies).select(
        "doc_id", "size", "source", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        F.slice("block_shards", F.lit(1), F.col("copies")).alias("shards"), "draw")


def _deal_blocks(blocks: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Give each draw of a block a shard, so that every shard gets its quota of the source's blocks.

    A source's draws stand in a random order, and each shard takes the next
    ones up to its quota.
    """
    draws = blocks.select("source", "block", "start", F.explode_outer(
        F.when(F.col("draws") > 0, F.sequence(F.lit(1).cast("long"), F.col("draws")))).alias("turn"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block", "turn"), "block", "turn")
    numbered = draws.where("turn is not null").withColumn("number", F.row_number().over(order))
    taken = quotas.where("blocks > 0").select("source", "shard", F.explode(F.sequence(F.lit(1).cast("long"), "blocks")).alias("nth"))
    slots = taken.select(F.col("source").alias("of_source"), "shard", F.row_number().over(
        Window.partitionBy("source").orderBy("shard", "nth")).alias("slot"))
    matched = numbered.join(slots, numbered["source"].eqNullSafe(slots["of_source"]) & (numbered["number"] == slots["slot"]))
    by_block = matched.groupBy("source", "block", "start").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("turn", "shard"))), lambda d: d["shard"]).alias("block_shards"))
    idle = draws.where("turn is null").select("source", "block", "start", F.array().cast("array<int>").alias("block_shards"))
    return by_block.union(idle)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = 3, shards: int = 64,
                    seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken, all columns unchanged.

    Rows lie together by output shard and in random order within it.
    """
    mix = mix_sources(docs, weights, max_repeats, shards, seed, id_col, text_col, source_col)
    wanted, _ = settle(mix.where("copies > 0").select("draw", "shards").dropDuplicates(["draw"]))
    wanted = wanted.hint("merge")
    draw = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])
    copied = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), draw.alias("doc_draw")).join(
        wanted, F.col("doc_draw") == F.col("draw")).select("doc", "draw", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64("draw", "copy")
    return copied.repartition("shard", order).sortWithinPartitions("shard", order).select("doc.*")
