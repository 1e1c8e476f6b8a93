"""Machine-hour features, an intrusion scorer, a pattern anomaly score and
task behaviour clusters.

Relation and node types are open vocabularies, so they are hashed into a
fixed number of buckets: no list of types is ever collected to the driver.
Models come from Spark ML and train where the data lives.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracegraph.functions.staging import attach_scalars
from tracegraph.operators.analytics import incident_hours
from tracegraph.operators.components import cut
from tracegraph.functions.timeparse import utc_hour
from tracegraph.plans.jobs import DEFAULT_SINCE
from tracegraph.plans.queries import (
    current_vertices, fresh_machine_edges)
from tracegraph.sources.tables import read_incidents, table_path

FEATURE_BUCKETS = 32


def hashed_counts(entries_col, buckets: int = FEATURE_BUCKETS):
    """Fold an array of (key, count) into ``buckets`` sums by hash of the key."""
    return F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda i: F.aggregate(
        F.filter(entries_col, lambda e: F.pmod(F.xxhash64(e["key"]), F.lit(buckets)) == i),
        F.lit(0).cast("double"), lambda acc, e: acc + e["value"].cast("double")))


def machine_hour_features(spark, data_dir, since=DEFAULT_SINCE):
    """Per (machine, UTC hour): edge count, counts per relation type, incident label."""
    edges = fresh_machine_edges(spark, data_dir, since).filter(F.col("received_at").isNotNull())
    per_type = edges.groupBy("machine_id", utc_hour(F.col("received_at")).alias("hour"),
                             "w3c_type").agg(F.count(F.lit(1)).alias("n"))
    features = per_type.groupBy("machine_id", "hour").agg(
        F.sum("n").alias("n_edges"),
        F.map_from_entries(F.collect_list(F.struct("w3c_type", "n"))).alias("type_counts"))
    incidents = read_incidents(spark, table_path(data_dir, "incidents")).select(
        "incident_id", "machine_id", "opened_at", "closed_at",
        F.lower(F.trim("label")).alias("label")).distinct()
    data_end = features.agg((F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("_end"))
    hours = incident_hours(attach_scalars(incidents, data_end), F.col("_end"))
    labels = hours.groupBy("machine_id", "hour").agg(
        F.max(F.when(F.col("label") == "intrusion", 2).when(F.col("label") == "benign", 1))
        .alias("_rank"))
    out = features.join(labels, ["machine_id", "hour"], "left")
    label = F.when(F.col("_rank") == 2, "intrusion").when(F.col("_rank") == 1, "benign")
    return out.select("machine_id", "hour", "n_edges", "type_counts", label.alias("label"))


def _history_features(features: DataFrame) -> DataFrame:
    """Hashed type shares of the hour and their change against the machine's earlier hours."""
    entries = F.map_entries(F.col("type_counts"))
    counts = hashed_counts(entries)
    df = features.select("machine_id", "hour", "n_edges", "label", counts.alias("_c"))
    df = df.withColumn("_share", F.transform("_c", lambda x: x / F.col("n_edges")))
    by_machine = Window.partitionBy("machine_id").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    prior_n = F.sum("n_edges").over(by_machine)
    prior_c = F.array(*[F.coalesce(F.sum(F.col("_c")[i]).over(by_machine), F.lit(0.0))
                        for i in range(FEATURE_BUCKETS)])
    df = df.withColumn("_prior_n", F.coalesce(prior_n, F.lit(0)))
    df = df.withColumn("_prior_c", prior_c)
    prior_share = F.transform("_prior_c", lambda x: F.when(F.col("_prior_n") > 0,
                                                           x / F.col("_prior_n")).otherwise(0.0))
    diff = F.zip_with("_share", prior_share, lambda a, b: a - b)
    scale = F.array(F.log1p(F.col("n_edges").cast("double")),
                    F.log1p(F.col("_prior_n").cast("double")))
    return df.withColumn("_features", F.concat(
        F.col("_share"), diff, F.transform("_c", lambda x: F.log1p(x)), scale))


def intrusion_window_classifier(spark, data_dir, since=DEFAULT_SINCE):
    """Score every machine-hour for intrusion with a logistic regression.

    Trains on labelled hours of machines whose decimal ID is not divisible by
    5; those machines are held out for evaluation and never trained on.
    Features use only the hour's provenance and the same machine's earlier
    hours.
    """
    features = _history_features(machine_hour_features(spark, data_dir, since))
    data = features.select("machine_id", "hour", "label",
                           array_to_vector("_features").alias("raw_features"))
    held_out = F.col("machine_id").try_cast("decimal(38,0)") % 5 == 0
    train = data.filter(F.col("label").isNotNull() & ~F.coalesce(held_out, F.lit(False))).withColumn(
        "y", (F.col("label") == "intrusion").cast("double"))
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True)
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01,
                            elasticNetParam=0.0, maxIter=200)
    model = Pipeline(stages=[scaler, lr]).fit(train)
    scored = model.transform(data)
    return scored.select("machine_id", "hour",
                         vector_to_array("probability")[1].alias("score"))


def flow_pattern_anomaly(spark, data_dir, since=DEFAULT_SINCE):
    """Total-variation distance between an hour's flow-pattern mix and the
    machine's mix over all earlier hours (0 = same mix, 1 = disjoint).

    Hours without history score null. Only patterns present in the hour are
    joined: the share of earlier patterns absent from it is 1 minus the
    prior share of those present.
    """
    edges = fresh_machine_edges(spark, data_dir, since).filter(F.col("received_at").isNotNull())
    dim = current_vertices(spark, data_dir, since).select("machine_id", "id", "w3c_type")
    s = dim.select("machine_id", F.col("id").alias("src"), F.col("w3c_type").alias("src_type"))
    d = dim.select("machine_id", F.col("id").alias("dst"), F.col("w3c_type").alias("dst_type"))
    typed = edges.join(s, ["machine_id", "src"], "left").join(d, ["machine_id", "dst"], "left")
    pattern = F.concat_ws("|", F.coalesce("src_type", F.lit("?")), "w3c_type",
                          F.coalesce("dst_type", F.lit("?")))
    per = typed.groupBy("machine_id", utc_hour(F.col("received_at")).alias("hour"),
                        pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n"))
    hour_tot = per.groupBy("machine_id", "hour").agg(F.sum("n").alias("n_edges"))
    by_pattern = Window.partitionBy("machine_id", "pattern").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    per = per.withColumn("prior_n", F.coalesce(F.sum("n").over(by_pattern), F.lit(0)))
    by_machine = Window.partitionBy("machine_id").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = hour_tot.withColumn("n_prior_edges",
                                 F.coalesce(F.sum("n_edges").over(by_machine), F.lit(0)))
    joined = per.join(totals, ["machine_id", "hour"])
    p = F.col("n") / F.col("n_edges")
    q = F.when(F.col("n_prior_edges") > 0,
               F.col("prior_n") / F.col("n_prior_edges")).otherwise(F.lit(0.0))
    agg = joined.groupBy("machine_id", "hour", "n_edges", "n_prior_edges").agg(
        F.sum(F.abs(p - q)).alias("_present"), F.sum(q).alias("_q_present"))
    score = F.when(F.col("n_prior_edges") > 0,
                   0.5 * (F.col("_present") + (F.lit(1.0) - F.col("_q_present"))))
    return agg.select("machine_id", "hour", "n_edges", "n_prior_edges", score.alias("score"))


def task_behaviour_clusters(spark, data_dir, since=DEFAULT_SINCE, k: int = 8, seed: int = 7):
    """K-means clusters of tasks by the relation types and endpoint types they touch."""
    edges = fresh_machine_edges(spark, data_dir, since)
    dim = current_vertices(spark, data_dir, since).select("machine_id", "id", "w3c_type")
    for end in ("src", "dst"):
        types = dim.select("machine_id", F.col("id").alias(end), F.col("w3c_type").alias(f"{end}_type"))
        edges = edges.join(types, ["machine_id", end], "left")

    def touched(end: str, other: str, direction: str):
        keys = F.array(F.concat(F.lit(f"{direction}:"), "w3c_type"), F.concat(F.lit("peer:"), F.coalesce(f"{other}_type", F.lit("?"))))
        return F.when(F.col(f"{end}_type") == "task", F.transform(keys, lambda key: F.struct(F.col(end).alias("id"), key.alias("key"))))

    none = F.array().cast("array<struct<id:string,key:string>>")
    tokens = edges.select("machine_id", F.explode(F.concat(
        F.coalesce(touched("src", "dst", "out"), none), F.coalesce(touched("dst", "src", "in"), none))).alias("touch")).select("machine_id", "touch.*")
    counts = tokens.groupBy("machine_id", "id", "key").agg(F.count(F.lit(1)).alias("value"))
    per_task = counts.groupBy("machine_id", "id").agg(
        F.sum("value").alias("n_edges"),
        F.collect_list(F.struct("key", "value")).alias("_e"))
    vec = F.transform(hashed_counts(F.col("_e")), lambda x: x / F.col("n_edges"))
    # Both the training and the assignment read the features.
    data = cut(per_task.select("machine_id", "id", "n_edges", array_to_vector(vec).alias("features")))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    return model.transform(data).select("machine_id", F.col("id").alias("task"),
                                        F.col("cluster").cast("int"), "n_edges")


