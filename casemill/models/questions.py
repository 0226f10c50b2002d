"""Targets and input features for the three prediction tasks: hospitalization, death and reporter type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemill.functions.reports import professional_flag
from casemill.functions.text import is_flag_set
from casemill.models.preprocessing import ModelInputs
from casemill.models.splits import assign_split
from casemill.operators.features import flatten_reports
from casemill.schemas import TARGET, WARNING_FLAG

_NUMERIC_FEATURES = ("patient_age", "nb_drugs", "nb_reactions", "nb_suspect_drugs")
_SHARED_CATEGORICAL_FEATURES = (
    "patient_sex",
    "route_of_admin",
    "country",
    "is_concomitant_present",
)

# The outcome is treated as categorical because its highest value means "unknown", not "worst".
HOSPITALIZATION_INPUTS = ModelInputs(
    _NUMERIC_FEATURES,
    (
        *_SHARED_CATEGORICAL_FEATURES,
        "reporter_qualification",
        "worst_reaction_outcome",
        WARNING_FLAG,
    ),
)
# The reaction outcome and seriousness fields are excluded because they would leak the target.
DEATH_INPUTS = ModelInputs(
    _NUMERIC_FEATURES, (*_SHARED_CATEGORICAL_FEATURES, "reporter_qualification")
)
REPORTER_INPUTS = ModelInputs(
    _NUMERIC_FEATURES, (*_SHARED_CATEGORICAL_FEATURES, "worst_reaction_outcome", TARGET)
)


def build_hospitalization_examples(
    df: DataFrame, id_column: str = "row_id"
) -> DataFrame:
    """Build examples from the flat dataset, labelled by whether the patient was hospitalized."""
    return assign_split(df, id_column, F.col(TARGET))


def build_death_examples(reports_df: DataFrame) -> DataFrame:
    """Build examples from nested reports, labelled by whether the patient died."""
    flat_df = flatten_reports(reports_df, keep=["report_id", "seriousnessdeath"])
    examples_df = assign_split(
        flat_df, "report_id", is_flag_set(F.col("seriousnessdeath")).cast("int")
    )
    return examples_df.select(
        "report_id", "split_name", "target", *DEATH_INPUTS.columns
    )


def build_reporter_examples(reports_df: DataFrame) -> DataFrame:
    """Build examples from nested reports, labelled by whether the reporter is a health professional."""
    examples_df = assign_split(
        flatten_reports(reports_df),
        "report_id",
        professional_flag(F.col("reporter_qualification")),
    )
    return examples_df.select(
        "report_id", "split_name", "target", *REPORTER_INPUTS.columns
    )
