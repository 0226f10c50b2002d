"""Group generic and brand drug names into families: connected components over shared labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.drug_names import normalize_name
from casemill.operators.components import find_connected_components
from casemill.operators.features import explode_drug_keys
from casemill.operators.joins import LookupTable
from casemill.operators.label_matching import parse_label_name_lists
from casemill.workspace import materialize


def build_name_families(labels: DataFrame) -> DataFrame:
    """Map each label drug key to its family's minimum key, size, and whether any of its labels has a warning.

    Each key on a label gets an edge to that label's minimum key, which avoids generating all pairs.
    """
    drug_keys = F.array_remove(F.transform(F.flatten("names"), normalize_name), "")
    label_keys = parse_label_name_lists(labels).select(
        "has_warning", drug_keys.alias("drug_keys")
    )
    edges = materialize(
        explode_drug_keys(
            label_keys.withColumn("smallest_key", F.array_min("drug_keys"))
        )
        .groupBy("drug_key", "smallest_key")
        .agg(F.max("has_warning").alias("has_warning"))
    )
    components = find_connected_components(
        edges.select("drug_key", "smallest_key")
    ).withColumnRenamed("node", "drug_key")
    members = (
        edges.groupBy("drug_key")
        .agg(F.max("has_warning").alias("has_warning"))
        .join(components, "drug_key", "left")
        .withColumn("family_key", F.coalesce("root", "drug_key"))
    )
    families = members.groupBy("family_key").agg(
        F.count("*").alias("family_size"),
        F.max("has_warning").alias("family_has_warning"),
    )
    return LookupTable(families, ["family_key"]).attach(
        members.select("drug_key", "family_key")
    )
