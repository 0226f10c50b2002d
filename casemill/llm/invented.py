"""Synthetic values and sentences for training the starter models, each derived from a seed column."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# In a pattern, each placeholder is replaced with a random character from its alphabet.
PLACEHOLDERS = {
    "#": string.digits,
    "%": string.digits[2:],
    "~": string.hexdigits[:16],
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits[2:8],
    "&": string.ascii_letters + string.digits,
}


def seeded_randint(
    seed: Column, salt: Column | str, n_outcomes: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(n_outcomes)).cast("int")


def seeded_choice(seed: Column, salt: str, options: Sequence[str] | Column) -> Column:
    """Deterministically pick one of the options, given as an array column or as strings that contain no tabs."""
    options = options if isinstance(options, Column) else string_array_literal(options)
    return F.get(options, seeded_randint(seed, salt, F.size(options)))


def string_array_literal(values: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(values)), "\t")


def fill(seed: Column, pattern: Column) -> Column:
    """Replace the ``PLACEHOLDERS`` in a pattern with seeded random characters."""
    alphabets = F.map_from_arrays(
        string_array_literal(list(PLACEHOLDERS)),
        string_array_literal(list(PLACEHOLDERS.values())),
    )

    def fill_char(char: Column, position: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, char), char)
        return F.substring(
            alphabet,
            seeded_randint(seed, position, F.greatest(F.length(alphabet), F.lit(1)))
            + 1,
            1,
        )

    return F.array_join(F.transform(F.split(pattern, ""), fill_char), "")
