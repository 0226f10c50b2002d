"""Flatten nested reports into features and drug keys, using only built-in expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemill.functions import drug_names
from casemill.functions import reports as fields
from casemill.functions.text import clean_code, is_flag_set, parse_decimal
from casemill.functions.values import named
from casemill.schemas import DATASET_COLUMNS, TARGET, WARNING_FLAG

# The expressions below are cached because they are slow to build and the same for every DataFrame.


@cache
def hospitalized() -> Column:
    """Return the target of a nested report: 1 if the patient was hospitalized, otherwise 0."""
    return is_flag_set(F.col(TARGET)).cast("int")


@cache
def _extract_drug_keys() -> Column:
    return drug_names.extract_drug_keys(F.col("patient.drug")).alias("drug_keys")


@cache
def _extract_fields() -> list[Column]:
    """Return the report fields needed for flattening. Selecting leaf fields enables nested column pruning."""
    outcomes = F.col("patient.reaction.reactionoutcome")
    return named(
        {
            "patient_age": parse_decimal(F.col("patient.patientonsetage")),
            "nb_reactions": fields.list_size(outcomes),
            "worst_reaction_outcome": F.array_max(fields.outcome_codes(outcomes)),
            "patient_sex": F.col("patient.patientsex"),
            "reporter_qualification": F.col("primarysource.qualification"),
            "country": F.col("occurcountry"),
            TARGET: hospitalized(),
            "_drug_roles": F.transform("patient.drug.drugcharacterization", clean_code),
            "_drug_routes": F.col("patient.drug.drugadministrationroute"),
        }
    )


@cache
def _drug_features() -> dict[str, Column]:
    roles = F.col("_drug_roles")
    return {
        "nb_drugs": fields.list_size(roles),
        "nb_suspect_drugs": fields.suspect_count(roles),
        "route_of_admin": fields.primary_route(roles, F.col("_drug_routes")),
        "is_concomitant_present": fields.concomitant_flag(roles),
        WARNING_FLAG: F.lit(0),
    }


def flatten_reports(
    reports: DataFrame, keep: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Flatten each report into the ``keep`` columns, the twelve dataset columns and the ``drug_keys`` array.

    Accepts both stored reports and reports parsed from pages. Values are not validated, the age
    is not converted to years, and the worst outcome is simply the highest code. The warning flag
    is 0 until the rows are enriched.
    """
    extracted_df = reports.select(*keep, *_extract_fields(), _extract_drug_keys())
    return extracted_df.withColumns(_drug_features()).select(
        *keep, *DATASET_COLUMNS, "drug_keys"
    )


def extract_keyed_reports(
    reports: DataFrame, keep: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Select only the columns needed for drug statistics: ``keep``, the target and ``drug_keys``."""
    return reports.select(*keep, hospitalized().alias(TARGET), _extract_drug_keys())


def explode_drug_keys(df: DataFrame) -> DataFrame:
    """Explode ``drug_keys`` into one row per ``drug_key``."""
    # An inner explode makes Catalyst infer a size filter that evaluates the array a second time.
    exploded_df = df.withColumn("drug_key", F.explode_outer("drug_keys")).drop(
        "drug_keys"
    )
    return exploded_df.filter(F.col("drug_key").isNotNull())


def with_packed_keys(df: DataFrame) -> DataFrame:
    """Serialize the ``drug_keys`` array to the single string used in CSV."""
    return df.withColumn("drug_keys", drug_names.serialize_keys(F.col("drug_keys")))


def with_unpacked_keys(df: DataFrame) -> DataFrame:
    """Parse the serialized ``drug_keys`` string into an array of distinct keys."""
    return df.withColumn(
        "drug_keys", F.array_distinct(drug_names.unpack_keys(F.col("drug_keys")))
    )


def explode_packed_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Explode the serialized ``drug_keys`` string into one row per key with its position, keeping duplicates."""
    keys = drug_names.unpack_keys(F.col("drug_keys"))
    return df.select(id_column, F.posexplode(keys).alias("key_position", "drug_key"))


def summarize_report_keys(reports: DataFrame) -> DataFrame:
    """Return each report's candidate drug count, key count and serialized keys."""
    n_candidates = fields.list_size(
        drug_names.select_candidate_drugs(F.col("patient.drug"))
    )
    keyed_reports = reports.select(
        "report_id", n_candidates.alias("n_candidates"), _extract_drug_keys()
    )
    summary_df = keyed_reports.select(
        "report_id",
        "n_candidates",
        F.array_size("drug_keys").alias("n_keys"),
        "drug_keys",
    )
    return with_packed_keys(summary_df)


def extract_drug_entry_keys(reports: DataFrame) -> DataFrame:
    """Return one row per drug entry, with its key and the key's source field."""
    entries = reports.select(
        "report_id", F.posexplode("patient.drug").alias("drug_position", "drug")
    )
    return entries.select(
        "report_id",
        "drug_position",
        drug_names.best_name_field(F.col("drug")).alias("name_field"),
        drug_names.drug_key(F.col("drug")).alias("drug_key"),
    )


def normalize_product_names(reports: DataFrame) -> DataFrame:
    """Map each distinct free-text product name to its key, normalizing each name only once."""
    product_name = F.col("medicinalproduct")
    return (
        reports.select(
            F.explode("patient.drug.medicinalproduct").alias("medicinalproduct")
        )
        .filter(product_name.isNotNull())
        .groupBy(product_name)
        .agg(F.count("*").alias("n_entries"))
        .select(
            product_name,
            drug_names.normalize_name(product_name).alias("drug_key"),
            "n_entries",
        )
    )


def compute_refined_features(reports: DataFrame) -> DataFrame:
    """Compute, for each report, the full versions of the features that the dataset simplifies.

    These are the age in years, the number of distinct reactions, the most severe outcome and the
    main drug's ``drug_key``, which is null if there is none.
    """
    reaction_terms = F.array_distinct(
        F.array_compact("patient.reaction.reactionmeddrapt")
    )
    parsed_df = reports.select(
        "report_id",
        parse_decimal(F.col("patient.patientonsetage")).alias("age"),
        F.col("patient.patientonsetageunit").alias("age_unit"),
        fields.list_size(reaction_terms).alias("nb_distinct_reactions"),
        fields.outcome_codes(F.col("patient.reaction.reactionoutcome")).alias(
            "outcomes"
        ),
        F.get(drug_names.select_candidate_drugs(F.col("patient.drug")), 0).alias(
            "main_drug"
        ),
    )
    return parsed_df.select(
        "report_id",
        fields.age_in_years(F.col("age"), F.col("age_unit")).alias("age_years"),
        "nb_distinct_reactions",
        fields.gravest_outcome(F.col("outcomes")).alias("gravest_outcome"),
        drug_names.drug_key(F.col("main_drug")).alias("drug_key"),
    )
