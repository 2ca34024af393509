"""Vendor entity resolution: group vendor ids linked by renames and acquisitions into firms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.components import connected_components
from tallywatch.operators.skew import salted_join
from tallywatch.schemas import VENDOR
from tallywatch.sources.scratch import Scratch, materialize


def resolve_linked_vendors(links: DataFrame) -> DataFrame:
    """Map each id in `links` to `firm_id`, the lowest id in its component, and add `firm_size`."""
    pairs = links.select(VENDOR, "same_as_vendor_id").toDF("node", "neighbour")
    nodes = (
        pairs.select(F.explode(F.array("node", "neighbour")).alias("node"))
        .dropna()
        .distinct()
    )
    with Scratch(links.sparkSession) as scratch:
        labelled = nodes.join(connected_components(pairs, scratch), "node", "left")
        members = materialize(labelled.withColumn("label", F.coalesce("label", "node")))
    firms = members.groupBy("label").agg(
        F.min("node").alias("firm_id"), F.count("*").alias("firm_size")
    )
    return salted_join(members, firms, ["label"]).select(
        F.col("node").alias(VENDOR), "firm_id", "firm_size"
    )


def invoices_by_firm(invoices: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each linked vendor id in `invoices` with its firm id."""
    firm_lookup = resolve_linked_vendors(links).where(F.col(VENDOR) != F.col("firm_id"))
    return (
        salted_join(invoices, firm_lookup.select(VENDOR, "firm_id"), [VENDOR], "left")
        .withColumn(VENDOR, F.coalesce("firm_id", VENDOR))
        .select(*invoices.columns)
    )
