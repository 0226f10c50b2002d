"""Column expressions for the coded fields of an adverse-event report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemill.functions.text import clean_code, parse_int

# drugcharacterization codes.
SUSPECT = "1"
CONCOMITANT = "2"

# reactionoutcome codes range from recovered (1) to fatal (5); 6 means unknown.
RECOVERED = 1
FATAL = 5
UNKNOWN_OUTCOME = 6

# primarysource.qualification codes: physician, pharmacist, other professional; lawyer, consumer.
PROFESSIONAL_REPORTERS = ("1", "2", "3")
LAY_REPORTERS = ("4", "5")

# patientonsetageunit codes, mapped to the (multiplier, divisor) that converts the age to years.
AGE_UNITS = {
    "800": (10, 1),
    "801": (1, 1),
    "802": (1, 12),
    "803": (7, 365.25),
    "804": (1, 365.25),
    "805": (1, 8766),
}
AGE_UNIT_YEARS = "801"


def list_size(values: Column) -> Column:
    """Return the size of an array, treating null as empty."""
    return F.coalesce(F.array_size(values), F.lit(0))


def suspect_count(drug_roles: Column) -> Column:
    """Count the suspect drugs in an array of cleaned drugcharacterization codes."""
    return list_size(drug_roles) - list_size(F.array_remove(drug_roles, SUSPECT))


def concomitant_flag(drug_roles: Column) -> Column:
    """Return 1 if any cleaned drugcharacterization code is concomitant, else 0."""
    return F.when(F.array_contains(drug_roles, CONCOMITANT), 1).otherwise(0)


def primary_route(drug_roles: Column, routes: Column) -> Column:
    """Return the route of the first suspect drug, else of the first drug. Later drugs are not used as a fallback."""
    position = F.greatest(F.array_position(drug_roles, SUSPECT), F.lit(1))
    return F.try_element_at(routes, position.cast("int"))


def outcome_codes(outcomes: Column) -> Column:
    """Parse the distinct reaction outcomes as integers. Non-integer values become null."""
    return F.transform(F.array_distinct(outcomes), lambda outcome: parse_int(outcome))


def gravest_outcome(codes: Column) -> Column:
    """Return the most severe known outcome, falling back to "unknown" if present, so fatal outranks unknown."""
    max_known_outcome = F.array_max(
        F.filter(codes, lambda code: code.between(RECOVERED, FATAL))
    )
    return F.coalesce(
        max_known_outcome,
        F.when(F.array_contains(codes, UNKNOWN_OUTCOME), UNKNOWN_OUTCOME),
    )


def age_in_years(age: Column, unit: Column) -> Column:
    """Convert an age to years. A null unit defaults to years; an unrecognized unit gives null."""
    unit_code = F.coalesce(clean_code(unit), F.lit(AGE_UNIT_YEARS))
    return F.coalesce(
        *[
            F.when(unit_code == code, age * multiplier / divisor)
            for code, (multiplier, divisor) in AGE_UNITS.items()
        ]
    )


def professional_flag(qualification: Column) -> Column:
    """Return 1 for a health professional, 0 for a lay reporter and null otherwise."""
    code = clean_code(qualification)
    return F.when(code.isin(*PROFESSIONAL_REPORTERS), 1).when(
        code.isin(*LAY_REPORTERS), 0
    )
