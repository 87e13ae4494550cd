"""Network graph jobs: shortest hop counts between stations and connected parts.

The graph is the union of the line routes: consecutive stations of a line are
joined by an edge, and a transfer station is one node on all its lines. Along
one line the hop count is the difference of positions, so only the transfer
stations need an iterative shortest-path closure; every other distance
follows from it in a fixed number of joins and window sweeps. The iteration
count is the number of line changes on a shortest path, not the length of a
line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions.reach import reach_in_hour
from switchyard.functions.time import millis_to_timestamp
from switchyard.operators.materialize import settle
from switchyard.operators.sequences import previous_in_order
from switchyard.plans.stations.queries import line_stations_of, route_neighbors_of, stops
from switchyard.plans.trains.queries import ARRIVAL_ORDER, arrivals, hour_bucket


def _membership(route: DataFrame) -> DataFrame:
    """``line, station_id, position`` for every node on a route.

    A route row without a station id has no edges, so it cuts its line; each
    unbroken run of known stations becomes a segment of its own, and the hop
    count along a segment stays the difference of positions.
    """
    along = Window.partitionBy("line").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    cuts = F.sum(F.col("station_id").isNull().cast("int")).over(along)
    return (route.withColumn("_segment", cuts).where(F.col("station_id").isNotNull())
            .select(F.concat_ws("#", F.col("line"), F.col("_segment").cast("string")).alias("line"),
                    "station_id", "position"))


def _transfers(member: DataFrame) -> DataFrame:
    multi = member.groupBy("station_id").agg(F.count_distinct("line").alias("_n")).where(F.col("_n") >= 2)
    return member.join(multi.select("station_id"), "station_id", "left_semi")


def _sweep(rows: DataFrame, part: list[str]) -> DataFrame:
    """1-D distance transform along a line.

    ``rows`` holds sources (``cost`` set) and targets (``cost`` null) with a
    ``position``. Each row gets ``best``: the least ``cost + |position gap|``
    over the sources of its partition.
    """
    order = Window.partitionBy(*part).orderBy("position")
    before = order.rangeBetween(Window.unboundedPreceding, 0)
    after = order.rangeBetween(0, Window.unboundedFollowing)
    fwd = F.min(F.col("cost") - F.col("position")).over(before) + F.col("position")
    bwd = F.min(F.col("cost") + F.col("position")).over(after) - F.col("position")
    return rows.withColumn("best", F.least(fwd, bwd))


def transfer_distances(member: DataFrame) -> DataFrame:
    """Shortest hop counts between transfer stations: ``src, dst, hops``.

    Starts from the distances along shared lines and squares in the min-plus
    sense: each round joins known paths end to end, so the number of line
    segments covered doubles and about log2(segments) rounds settle it. The
    table is transfer pairs only, bounded by the network. Distances never
    grow and keys are only added, so an unchanged count and sum means
    nothing improved.
    """
    k = _transfers(member)
    a = k.select(F.col("line"), F.col("station_id").alias("src"), F.col("position").alias("p1"))
    b = k.select(F.col("line"), F.col("station_id").alias("dst"), F.col("position").alias("p2"))
    size = [F.count(F.lit(1)).alias("n"), F.sum("hops").alias("total")]
    dist, seen = settle(a.join(b, "line").groupBy("src", "dst").agg(
        F.min(F.abs(F.col("p1") - F.col("p2"))).alias("hops")), *size)
    while True:
        left = dist.withColumnRenamed("dst", "mid").withColumnRenamed("hops", "h1")
        right = dist.withColumnRenamed("src", "mid").withColumnRenamed("hops", "h2")
        step = left.join(right, "mid").select("src", "dst", (F.col("h1") + F.col("h2")).alias("hops"))
        dist, now = settle(dist.unionByName(step).groupBy("src", "dst").agg(F.min("hops").alias("hops")), *size)
        if now == seen:
            return dist
        seen = now


def hop_distances_of(route: DataFrame) -> DataFrame:
    member, _ = settle(_membership(route))  # small, and read in every round below
    k = _transfers(member)
    d = transfer_distances(member)
    # Best cost from every station to every transfer station, through its own line.
    seeds = (d.join(k.select(F.col("station_id").alias("src"), "line", "position"), "src")
             .select(F.col("dst").alias("kb"), "line", "position", F.col("hops").alias("cost")))
    targets = (seeds.select("kb", "line").distinct().join(member, "line")
               .select("kb", "line", "position", F.lit(None).cast("long").alias("cost"),
                       F.col("station_id").alias("a")))
    to_transfer = (_sweep(seeds.withColumn("a", F.lit(None).cast("long")).unionByName(targets), ["kb", "line"])
                   .where(F.col("a").isNotNull())
                   .groupBy("a", "kb").agg(F.min("best").alias("cost")))
    # Sources on each line: the station itself (cost 0) and transfer stations at their cost.
    own = member.select(F.col("station_id").alias("a"), "line", "position", F.lit(0).cast("long").alias("cost"))
    via = (to_transfer.join(k.select(F.col("station_id").alias("kb"), "line", "position"), "kb")
           .select("a", "line", "position", F.col("cost").cast("long").alias("cost")))
    sources = own.unionByName(via)
    reach = (sources.select("a", "line").distinct().join(member, "line")
             .select("a", "line", "position", F.lit(None).cast("long").alias("cost"),
                     F.col("station_id").alias("b")))
    swept = (_sweep(sources.withColumn("b", F.lit(None).cast("long")).unionByName(reach), ["a", "line"])
             .where(F.col("b").isNotNull() & (F.col("a") != F.col("b"))))
    return swept.groupBy(F.col("a").alias("from_station_id"), F.col("b").alias("to_station_id")).agg(
        F.min("best").cast("int").alias("hops"))


def station_hop_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fewest hops between every pair of connected stations."""
    return hop_distances_of(route_neighbors_of(stops(spark, base_dir)))


def components_of(route: DataFrame) -> DataFrame:
    """Connected parts: lines sharing a station merge; each line is connected."""
    member, _ = settle(_membership(route).select("line", "station_id"))
    pairs = (member.alias("x").join(member.alias("y"), "station_id")
             .where(F.col("x.line") != F.col("y.line"))
             .select(F.col("x.line").alias("line"), F.col("y.line").alias("other")).distinct())
    labels = member.select("line").distinct().withColumn("label", F.col("line"))
    changed = True
    while changed:
        spread = (pairs.join(labels.withColumnRenamed("line", "other").withColumnRenamed("label", "_l"), "other")
                  .groupBy("line").agg(F.min("_l").alias("_l")))
        nxt = (labels.join(spread, "line", "left").join(labels.withColumnRenamed("label", "_old"), "line")
               .select("line", F.least("label", F.coalesce("_l", "label")).alias("label"), "_old"))
        # A line also takes the label of the line it is named after, so long chains settle in few rounds.
        onward = labels.select(F.col("line").alias("label"), F.col("label").alias("_onward"))
        nxt = nxt.join(onward, "label").select("line", F.least("label", "_onward").alias("label"), "_old")
        nxt, (changed,) = settle(nxt, F.count_if(F.col("label") != F.col("_old")))
        labels = nxt.drop("_old")
    station_label = member.join(labels, "line").select("station_id", "label").distinct()
    comp = station_label.groupBy("label").agg(
        F.min("station_id").alias("component_id"), F.count_distinct("station_id").alias("component_size"))
    return station_label.join(comp, "label").select("station_id", "component_id", "component_size")


def network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected part of every station of the line routes."""
    return components_of(route_neighbors_of(stops(spark, base_dir)))


def inferred_successors(arrival_rows: DataFrame) -> DataFrame:
    """Per line and station, the most frequent next station along the line.

    A train that left in direction ``b`` ran toward higher route positions, so
    it arrived at the successor of its previous station. One that left in
    direction ``a`` came from the successor of the station it reached. What
    counts is the direction it left in, as it turns on arrival at either end.
    Ties go to the smaller id.
    """
    lines = arrival_rows.where(F.col("line").isin("red", "blue", "green")
                               & F.lower("prev_direction").isin("a", "b")
                               & F.col("prev_station_id").isNotNull()
                               & (F.col("prev_station_id") != F.col("station_id")))
    onward = F.lower("prev_direction") == "b"
    moves = lines.groupBy(
        "line", F.when(onward, F.col("prev_station_id")).otherwise(F.col("station_id")).alias("station_id"),
        F.when(onward, F.col("station_id")).otherwise(F.col("prev_station_id")).alias("next_id"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return moves.groupBy("line", "station_id").agg(
        F.max_by("next_id", F.struct(F.col("n"), -F.col("next_id"))).alias("next_id"),
        F.sum("n").alias("n_transitions"))


def rank_to_end(successors: DataFrame, rounds: int) -> DataFrame:
    """Hops from each station to the end of its line by pointer jumping.

    Each round doubles the distance a pointer covers, so ``rounds`` of
    log2(stations) joins suffice. A station whose pointers never reach an end
    (a cycle in dirty data) gets a null rank.
    """
    nodes = successors.select("line", "station_id").unionByName(
        successors.where(F.col("next_id").isNotNull()).select("line", F.col("next_id").alias("station_id"))).distinct()
    state = (nodes.join(successors.select("line", "station_id", "next_id"), ["line", "station_id"], "left")
             .select("line", "station_id", F.col("next_id").alias("jump"),
                     F.when(F.col("next_id").isNotNull(), 1).otherwise(0).alias("dist")))
    for _ in range(rounds):
        ahead = state.select("line", F.col("station_id").alias("jump"), F.col("jump").alias("_jump"),
                             F.col("dist").alias("_dist"))
        state = (state.join(ahead, ["line", "jump"], "left")
                 .select("line", "station_id",
                         F.when(F.col("jump").isNotNull(), F.col("_jump")).alias("jump"),
                         (F.col("dist") + F.coalesce(F.col("_dist"), F.lit(0))).alias("dist")))
        state, _ = settle(state)
    return state.select("line", "station_id", F.when(F.col("jump").isNull(), F.col("dist")).alias("to_end"))


def route_order_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station order of each line inferred from observed train moves, beside the stop order.

    ``inferred_position`` counts stations from the line's start; ``agrees``
    tells whether the inferred next station is the route's next station
    (``neighbor_b``), so missing or wrong ``order`` values show up.
    """
    moves = arrivals(spark, base_dir, ["line", "station_id", "prev_station_id", "prev_direction"])
    stations = stops(spark, base_dir).select("station_id").distinct()
    both_known = moves.join(stations, "station_id", "left_semi").join(
        stations.withColumnRenamed("station_id", "prev_station_id"), "prev_station_id", "left_semi")
    successors, _ = settle(inferred_successors(both_known))
    longest = successors.groupBy("line").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    rounds = max(1, int(longest).bit_length() + 1)
    ranked = rank_to_end(successors, rounds)
    with_pos = ranked.withColumn("inferred_position", (F.max("to_end").over(Window.partitionBy("line"))
                                                       - F.col("to_end")).cast("int"))
    route = route_neighbors_of(stops(spark, base_dir))
    known = line_stations_of(stops(spark, base_dir))
    joined = (with_pos.join(successors, ["line", "station_id"], "left")
              .join(route.select("line", "station_id", F.col("neighbor_b").alias("route_next_station_id")),
                    ["line", "station_id"], "left")
              .join(known, ["line", "station_id"], "left"))
    return joined.select(
        "line", "station_id", "inferred_position", F.col("next_id").alias("inferred_next_station_id"),
        F.col("order").alias("stop_order"), "route_next_station_id",
        F.col("next_id").eqNullSafe(F.col("route_next_station_id")).alias("agrees"),
        F.coalesce(F.col("n_transitions"), F.lit(0)).alias("n_transitions"))


# ---------------------------------------------------------------- reach by the trains that ran

HOUR_MS = 3_600_000


def hourly_rides(arrival_rows: DataFrame, stop_rows: DataFrame) -> DataFrame:
    """Rides between known stations that begin and end within an hour, by that hour.

    Columns: ``hour`` (its start, in epoch milliseconds), ``from_id, to_id, departure, arrival``.
    """
    paired = previous_in_order(arrival_rows, ["train_id"], ARRIVAL_ORDER, ["station_id", "key_timestamp"], hour_bucket(),
                               prefix="before_")
    rides = paired.where("prev_station_id = before_station_id").select(
        F.col("before_station_id").alias("from_id"), F.col("station_id").alias("to_id"),
        F.col("before_key_timestamp").alias("departure"), F.col("key_timestamp").alias("arrival"))
    known = stop_rows.select("station_id").distinct()
    for end in ("from_id", "to_id"):
        rides = rides.join(known.withColumnRenamed("station_id", end), end, "left_semi")
    own_hour = F.floor(F.col("departure") / F.lit(HOUR_MS)) * HOUR_MS
    # On the full hour, a ride that takes no time also ends the hour before.
    return rides.withColumn("hour", F.explode(F.array(own_hour, own_hour - HOUR_MS))).where(
        (F.col("departure") >= F.col("hour")) & (F.col("arrival") <= F.col("hour") + HOUR_MS)).select(
        "hour", "from_id", "to_id", "departure", "arrival")


def station_reach_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many other stations a rider can reach within an hour of every full hour, by the trains that ran.

    The rides of each hour are followed once, from the last to the first, so the work grows with
    the rides and not with the pairs of stations that they connect.
    """
    columns = ["timestamp", "key_timestamp", "train_id", "station_id", "prev_station_id"]
    rides = hourly_rides(arrivals(spark, base_dir, columns), stops(spark, base_dir))
    reached = rides.groupBy("hour").applyInPandas(reach_in_hour, "station_id long, hour long, n_reachable long")
    return reached.withColumn("hour", millis_to_timestamp(F.col("hour")))
