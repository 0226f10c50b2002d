"""Validate dataset rows against the documented domain of each column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions.values import make_struct
from casemill.schemas import TARGET, WARNING_FLAG

# SQL predicates that a valid row must satisfy. A predicate that evaluates to null counts as a violation.
DOMAIN_RULES = {
    "patient_age": "patient_age IS NULL OR isnan(patient_age) OR patient_age BETWEEN 0 AND 120",
    "nb_drugs": "nb_drugs >= 1",
    "nb_reactions": "nb_reactions >= 1",
    "worst_reaction_outcome": (
        "worst_reaction_outcome IS NULL OR isnan(worst_reaction_outcome)"
        " OR worst_reaction_outcome IN (1, 2, 3, 4, 5, 6)"
    ),
    "nb_suspect_drugs": "nb_suspect_drugs >= 0",
    "patient_sex": "patient_sex IS NULL OR patient_sex IN ('0', '1', '2')",
    "reporter_qualification": "reporter_qualification IS NULL OR reporter_qualification IN ('1', '2', '3', '4', '5')",
    "route_of_admin": r"route_of_admin IS NULL OR route_of_admin RLIKE r'\A[0-9]{3}\z'",
    "country": r"country IS NULL OR country RLIKE r'\A[A-Z]{2}\z'",
    WARNING_FLAG: f"{WARNING_FLAG} IN (0, 1)",
    "is_concomitant_present": "is_concomitant_present IN (0, 1)",
    TARGET: f"{TARGET} IN (0, 1)",
    "suspects_exceed_drugs": "(nb_suspect_drugs > nb_drugs) IS NOT TRUE",
}


def with_rule_violations(dataset: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each row violates."""
    violations = [
        F.when(F.expr(f"({rule}) IS NOT TRUE"), name)
        for name, rule in DOMAIN_RULES.items()
    ]
    return dataset.withColumn("broken_rules", F.array_compact(F.array(*violations)))


def is_valid() -> Column:
    """Return a predicate that is true when a dataset row satisfies every rule."""
    return F.expr(" AND ".join(f"({rule}) IS TRUE" for rule in DOMAIN_RULES.values()))


def rows_per_rule(validated_df: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, based on ``broken_rules``."""
    violations = F.col("broken_rules")
    counts = [
        make_struct(
            rule_name=name, n_rows=F.count_if(F.array_contains(violations, name))
        )
        for name in DOMAIN_RULES
    ]
    return validated_df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
