"""Information flows in time: paths of edges that happen no earlier than the edge before them.

Two questions need different searches. Where the flows of a few incidents go
is searched from each of them (``spread``), and a vertex is remembered with
the best time only. When anything first leaves by an exit is asked of every
vertex at once, so that is computed backwards from the exits
(``first_exits``), with one row per vertex and time and none per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegraph.operators.components import cut, cut_round


def first_exits(steps: DataFrame, exits: DataFrame) -> DataFrame:
    """When a flow from each vertex first reaches an exit: (vid, left_at, exit).

    ``steps`` holds (src_vid, dst_vid, at), ``exits`` (vid, exit), the exit's
    name. ``left_at`` is the time of the last step of a flow, the least over
    all flows from the vertex, and ``exit`` the least name reached at that
    time. Vertices without a flow give no row.

    A departure (vid, at) leads to the best exit that any of its steps still
    reaches. A round takes the departures that improved and looks, in order
    of time, what arrivals at their vertices can reach from then on. Times in
    whole seconds keep a busy vertex at one row per second of the period.
    """
    steps = cut(steps.select("src_vid", "dst_vid", "at").distinct())
    departures = cut(steps.join(exits.withColumnRenamed("vid", "dst_vid"), "dst_vid")
                     .groupBy(F.col("src_vid").alias("vid"), "at").agg(F.min(F.struct(F.col("at").alias("left_at"), "exit")).alias("best")))
    changed = departures
    later = Window.partitionBy("vid").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    while not changed.isEmpty():
        touched = cut(changed.groupBy("vid").agg(F.max("at").alias("last")))
        arrivals = (steps.select(F.col("dst_vid").alias("vid"), "at").join(touched, "vid").filter("at <= last")
                    .select("vid", "at").distinct().withColumn("arrival", F.lit(True)))
        ahead = (arrivals.unionByName(departures.join(touched, "vid", "left_semi"), allowMissingColumns=True)
                 .withColumn("best", F.min("best").over(later)).filter("arrival")
                 .select(F.col("vid").alias("dst_vid"), "at", "best"))
        reached = steps.join(ahead, ["dst_vid", "at"]).groupBy(F.col("src_vid").alias("vid"), "at").agg(F.min("best").alias("found"))
        merged = cut_round(departures.join(reached, ["vid", "at"], "full")
                           .select("vid", "at", F.least("best", "found").alias("best"),
                                   (F.col("found").isNotNull() & (F.col("best").isNull() | (F.col("found") < F.col("best")))).alias("improved")))
        changed = merged.filter("improved")
        departures = merged.drop("improved")
    return departures.groupBy("vid").agg(F.min("best").alias("best")).select("vid", "best.*")


def spread(starts: DataFrame, links: DataFrame) -> DataFrame:
    """The links that flows from each search's starts pass through: (search, link), each once.

    ``starts`` holds (search, vid, at): from then on the vertex is reached.
    ``links`` holds (link, src_vid, dst_vid, at). A vertex reached earlier than
    known is searched again, but only for the links between the two times.
    """
    frontier = cut(starts.groupBy("search", "vid").agg(F.min("at").alias("since")).withColumn("until", F.lit(None).cast("bigint")))
    known = frontier.select("search", "vid", "since")
    links = cut(links)
    found = []
    while not frontier.isEmpty():
        passed = cut(frontier.join(links, F.col("vid") == F.col("src_vid"))
                     .filter((F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
                     .select("search", "link", "dst_vid", "at"))
        found.append(passed.select("search", "link"))
        reached = passed.groupBy("search", F.col("dst_vid").alias("vid")).agg(F.min("at").alias("at"))
        merged = cut_round(known.join(reached, ["search", "vid"], "full")
                           .select("search", "vid", F.least("since", "at").alias("since"), F.col("since").alias("until"),
                                   (F.col("at").isNotNull() & (F.col("since").isNull() | (F.col("at") < F.col("since")))).alias("earlier")))
        frontier = merged.filter("earlier").drop("earlier")
        known = merged.select("search", "vid", "since")
    result = starts.select("search", F.lit(None).cast("bigint").alias("link")).limit(0)
    for passed in found:
        result = result.unionByName(passed)
    return result


def causes_and_effects(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """The edges that could have led to each incident, and those that it could have affected.

    ``incidents`` holds (incident_id, machine_id, opened_at, closed_at; null
    if still open), ``events`` edges with machine_id, src, dst and happened_at. The core
    of an incident is the edges of its machine while it was open. An effect is
    in the core or starts where an earlier or simultaneous effect ended; a cause is in the
    core or ends where a later or simultaneous cause started. Equal keys are one vertex in
    the whole fleet. Undated edges are left out.

    Returns incident_id, the columns of ``events``, is_cause and is_effect.
    """
    events = cut(events.filter("happened_at is not null").withColumn("link", F.monotonically_increasing_id()))
    ids = cut(events.select(F.explode(F.array("src", "dst")).alias("key")).distinct().withColumn("vid", F.monotonically_increasing_id()))
    dated = events.select("link", "machine_id", "happened_at", "src", "dst", F.unix_micros("happened_at").alias("at"))
    for end in ("src", "dst"):
        dated = dated.join(ids.select(F.col("key").alias(end), F.col("vid").alias(f"{end}_vid")), end)
    dated = cut(dated.drop("src", "dst"))
    # Causes are the effects in a mirrored graph, where edges and time run backwards. Its vertices have odd numbers,
    # so one search does both.
    links = dated.select("link", (2 * F.col("src_vid")).alias("src_vid"), (2 * F.col("dst_vid")).alias("dst_vid"), "at").unionByName(
        dated.select((-1 - F.col("link")).alias("link"), (2 * F.col("dst_vid") + 1).alias("src_vid"), (2 * F.col("src_vid") + 1).alias("dst_vid"),
                     (-F.col("at")).alias("at")))
    during = (F.col("opened_at") <= F.col("happened_at")) & (F.col("closed_at").isNull() | (F.col("happened_at") < F.col("closed_at")))
    core = cut(dated.join(incidents.select("machine_id", F.col("incident_id").alias("search"), "opened_at", "closed_at"), "machine_id")
               .filter(during).select("search", "link", "src_vid", "dst_vid", "at"))
    starts = core.select("search", (2 * F.col("dst_vid")).alias("vid"), "at").unionByName(
        core.select("search", (2 * F.col("src_vid") + 1).alias("vid"), (-F.col("at")).alias("at")))
    reached = spread(starts, links).select("search", F.greatest("link", -1 - F.col("link")).alias("link"), (F.col("link") < 0).alias("is_cause"),
                                           (F.col("link") >= 0).alias("is_effect"))
    both = reached.unionByName(core.select("search", "link", F.lit(True).alias("is_cause"), F.lit(True).alias("is_effect")))
    marked = both.groupBy("search", "link").agg(F.max("is_cause").alias("is_cause"), F.max("is_effect").alias("is_effect"))
    return marked.join(events, "link").select(F.col("search").alias("incident_id"), *[c for c in events.columns if c != "link"], "is_cause", "is_effect")
