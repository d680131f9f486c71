"""Sets of codes and flags that often occur together in anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.operators.sinks import set_aside


def line_items(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """``label`` and ``items`` of every line: texts ``<name>=<value>`` in order of
    position, for each code and for each flag that isn't 0. Values that aren't
    whole numbers from 0 to 999 give none."""
    features = catalog.where(F.col("kind").isin("code", "flag")).select("position", "name", "kind").orderBy("position")
    items = []
    for f in features.collect():  # a few rows of the catalog
        value = F.get("features", F.lit(f["position"]))
        listed = value.between(0, 999) & (value == F.floor(value))
        if f["kind"] == "flag":
            listed &= value != 0
        items.append(F.when(listed, F.concat(F.lit(f"{f['name']}="), value.cast("int").cast("string"))))
    return valid.select("label", F.array_compact(F.array(*items)).alias("items") if items else
                        F.array().cast("array<string>").alias("items"))


def frequent_patterns(lines: DataFrame, least_percent: int = 1) -> DataFrame:
    """Every set of items that at least ``least_percent`` percent of the lines labelled 0.0
    hold together, with how many lines of each label hold it.

    Lines are reduced to their distinct sets of items first, and items that are
    rare themselves go, as no frequent set has one. What remains is a few sets of
    at most one item per feature, each of which is listed with all its subsets.
    """
    def counted(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.sum("n_anomaly").alias("n_anomaly"), F.sum("n_normal").alias("n_normal"))

    sets = set_aside(lines.groupBy("items").agg(
        F.count_if(F.col("label") == 0.0).alias("n_anomaly"), F.count_if(F.col("label") != 0.0).alias("n_normal")),
        "item-sets")
    total = sets.agg(F.sum("n_anomaly")).first()[0] or 0
    # At least one line, as a set that no anomaly has says nothing about them.
    often = (100 * F.col("n_anomaly") >= least_percent * total) & (F.col("n_anomaly") > 0)
    # A feature has at most 100 / least_percent frequent values, so this list is short.
    items = [r[0] for r in counted(sets.withColumn("item", F.explode("items")), "item").where(often).collect()]
    kept = F.filter("items", lambda i: i.isin(items)) if items else F.array().cast("array<string>")
    known = counted(sets.withColumn("kept", kept), "kept")
    none = F.array(F.array().cast("array<string>"))
    subsets = F.aggregate("kept", none, lambda found, item: F.concat(
        found, F.transform(found, lambda s: F.array_append(s, item))))
    found = counted(known.withColumn("pattern", F.explode(subsets)), "pattern").where(often & (F.size("pattern") > 0))
    return found.select(
        F.array_join("pattern", " & ").alias("pattern"), F.size("pattern").alias("n_items"), "n_anomaly", "n_normal",
        (F.col("n_anomaly") / (F.col("n_anomaly") + F.col("n_normal"))).alias("anomaly_share"))
