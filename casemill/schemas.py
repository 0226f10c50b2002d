"""Explicit schemas and column roles. The library never infers a schema from text input."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

PAGE_SIZE = 300

TARGET = "seriousnesshospitalization"
WARNING_FLAG = "has_black_box_warning"

# Excluded from the features to prevent target leakage: these come from the same seriousness assessment as the target.
LEAKAGE_FIELDS = (
    "serious",
    "seriousnessdeath",
    "seriousnesslifethreatening",
    "seriousnessdisabling",
    "seriousnesscongenitalanomali",
    "seriousnessother",
)


@dataclass(frozen=True)
class ColumnRoles:
    """The numeric, categorical and target columns of the dataset.

    A column's role, not its data type, determines how it is treated, because several categorical
    columns are stored as integers and must be excluded from means and correlations.
    """

    numeric: tuple[str, ...] = (
        "patient_age",
        "nb_drugs",
        "nb_reactions",
        "worst_reaction_outcome",
        "nb_suspect_drugs",
    )
    categorical: tuple[str, ...] = (
        "patient_sex",
        "reporter_qualification",
        "route_of_admin",
        "country",
        WARNING_FLAG,
        "is_concomitant_present",
    )
    target: str = TARGET

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    @property
    def coded(self) -> tuple[str, ...]:
        """The categorical columns and the target."""
        return (*self.categorical, self.target)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.features, self.target)

    def role_of(self, column: str) -> str:
        if column == self.target:
            return "target"
        return "numeric" if column in self.numeric else "categorical"


ROLES = ColumnRoles()
DATASET_COLUMNS = ROLES.columns

# Column types of the dataset after flattening.
DATASET_TYPES = {
    "patient_age": "double",
    "nb_drugs": "int",
    "nb_reactions": "int",
    "worst_reaction_outcome": "int",
    "nb_suspect_drugs": "int",
    "patient_sex": "string",
    "reporter_qualification": "string",
    "route_of_admin": "string",
    "country": "string",
    WARNING_FLAG: "int",
    "is_concomitant_present": "int",
    TARGET: "int",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


# Other tools export the nullable outcome as "6.0", so it is loaded as a double.
LOADED_DATASET_SCHEMA = to_ddl({**DATASET_TYPES, "worst_reaction_outcome": "double"})


def _report_field_types(name_type: str) -> dict[str, str]:
    openfda_type = f"struct<generic_name: {name_type}, brand_name: {name_type}, substance_name: {name_type}>"
    return {
        "safetyreportid": "string",
        "safetyreportversion": "string",
        "receivedate": "string",
        "sender": "string",
        **dict.fromkeys((*LEAKAGE_FIELDS, TARGET), "string"),
        "occurcountry": "string",
        "primarysource": "struct<qualification: string>",
        "patient": f"""struct<
            patientonsetage: string, patientonsetageunit: string, patientsex: string,
            reaction: array<struct<reactionmeddrapt: string, reactionoutcome: string>>,
            drug: array<struct<
                drugcharacterization: string, drugadministrationroute: string,
                medicinalproduct: string, openfda: {openfda_type}>>>""",
    }


# Schema of a report in a JSON page: all values are strings, except that a drug name may also be an array.
PAGE_REPORT_SCHEMA = to_ddl(_report_field_types("variant"))

# The page report schema pruned to the fields used in flattening. The parser skips the rest without materializing them.
FLATTENED_FIELDS_SCHEMA = f"""
    {TARGET} string, occurcountry string, primarysource struct<qualification: string>,
    patient struct<
        patientonsetage: string, patientsex: string, reaction: array<struct<reactionoutcome: string>>,
        drug: array<struct<
            drugcharacterization: string, drugadministrationroute: string, medicinalproduct: string,
            openfda: struct<generic_name: variant, brand_name: variant, substance_name: variant>>>>"""

STORED_REPORT_SCHEMA = to_ddl(
    {
        "report_id": "bigint",
        **_report_field_types("array<string>"),
        "safetyreportversion": "int",
        "receivedate": "date",
    }
)

SAVED_FILE_SCHEMA = "file_name string, saved_at timestamp, body string"
LABEL_SCHEMA = "label_id bigint, body string"
CACHE_SCHEMA = "drug_key string, has_warning int"
CSV_LINE_SCHEMA = "line_id bigint, line string"
DATASET_ROW_SCHEMA = f"row_id bigint, {LOADED_DATASET_SCHEMA}"
CALL_SCHEMA = (
    "call_id bigint, run_id bigint, called_at timestamp, endpoint string, page_offset bigint, "
    "drug_key string, search_field string, http_status int"
)
