"""Invented labelled sentences for the starter model: personal data in common formats, and what resembles it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.values import make_struct
from casemill.llm.invented import fill, seeded_choice, string_array_literal
from casemill.llm.pii_candidates import extract_digits, passes_luhn

_NEUTRAL_CONTEXTS = ("", "and ", "it is ", "????? ??? ", "see: ", "??????. ", "| ")
_NON_PII_CONTEXTS = (
    "order ",
    "invoice no. ",
    "serial number ",
    "ticket ",
    "tracking code ",
    "SKU ",
    "ref. ",
    "total: ",
)
_CARD_FORMATS = (
    "4###############",
    "4### #### #### ####",
    "5###-####-####-####",
    "4###.####.####.####",
    "37## ###### #####",
)
_PHONE_FORMATS = (
    "(%##) %##-####",
    "%##-%##-####",
    "%##.%##.####",
    "+1 (%##) %##-####",
    "+%# ## #### ####",
    "0% ## ## ## ##",
)
_BARE_PHONE_FORMATS = (
    "%#########",
    "%##-####",
    "%## ### ####",
    "0%## #######",
    "%## ## ## ##",
)
_DATE_FORMATS = ("19##-0%-1#", "0%/1#/19##", "2#.0%.19##", "200#-11-0%", "%/1#/##")
_NUMBER_FORMATS = (
    "%###",
    "%####",
    "%######",
    "%########",
    "%###########",
    "19##-20##",
    "% ### ###",
    "%##.##",
    "%.######",
)

# Each entry is (PII kind or None for a negative example, value formats, contexts that directly precede the value).
EXAMPLE_TEMPLATES = (
    (
        "email",
        (
            "????? [at] ?????? [dot] com",
            "????.?????(at)?????.de",
            "?????## at ????? dot org",
        ),
        _NEUTRAL_CONTEXTS,
    ),
    (
        "email",
        ("?????? AT ???? DOT net", "????? @ ??????.com", "???? {at} ?????.fr"),
        ("contact ", "e-mail: ", ""),
    ),
    (
        None,
        (
            "look at ??????.com",
            "hosted at ?????.org",
            "???? at ?????.????",
            "meet at 1#.30",
        ),
        _NEUTRAL_CONTEXTS,
    ),
    (
        "ip",
        (
            "2001:db8:~~~~:~~~:~~~~:~~~~:~~:~~~~",
            "fe80::~~~~:~~~~:~~~~",
            "2~~~:~~~::~~~~:1",
        ),
        ("from ", "IP ", ""),
    ),
    (None, ("1#:3#:0#", "%:2#:1#", "1:%:%"), ("from ", *_NEUTRAL_CONTEXTS)),
    ("card", _CARD_FORMATS, ("card number ", "Visa ", "%# ", *_NEUTRAL_CONTEXTS)),
    (
        None,
        (*_CARD_FORMATS, "%###############"),
        (*_NON_PII_CONTEXTS, *_NEUTRAL_CONTEXTS, *_NEUTRAL_CONTEXTS),
    ),
    ("phone", _PHONE_FORMATS, ("call ", "Phone: ", *_NEUTRAL_CONTEXTS)),
    ("phone", _PHONE_FORMATS, _NEUTRAL_CONTEXTS),
    (
        "phone",
        _BARE_PHONE_FORMATS,
        ("call me on ", "phone ", "Tel. ", "mobile: ", "fax ", "teléfono "),
    ),
    (
        None,
        (*_BARE_PHONE_FORMATS, *_NUMBER_FORMATS, "978-#-###-#####-#", "1#.#.####.###"),
        (*_NON_PII_CONTEXTS, *_NEUTRAL_CONTEXTS, *_NEUTRAL_CONTEXTS),
    ),
    (
        None,
        ("%##-%##-####", "%##-##-####", "SN##############", "AB## #### ####"),
        _NON_PII_CONTEXTS,
    ),
    (
        None,
        ("%###", "19##", "%##.##", "%####"),
        ("the phone costs ", "a call in ", "the card from ", "born in "),
    ),
    ("national_id", ("%##-##-####",), ("SSN ", *_NEUTRAL_CONTEXTS)),
    (
        "national_id",
        ("%########", "%## ## ####"),
        ("SSN: ", "social security number ", "tax id "),
    ),
    (
        "bank_account",
        ("DE## #### #### #### #### ##", "GB##BANK##############", "FR" + "#" * 25),
        ("IBAN ", "to ", ""),
    ),
    (
        "birth_date",
        _DATE_FORMATS,
        ("born ", "born on ", "date of birth: ", "DOB ", "geboren am "),
    ),
    (
        None,
        (*_DATE_FORMATS, "%.1#.2#"),
        ("published ", "updated ", "version ", *_NEUTRAL_CONTEXTS),
    ),
    (
        "address",
        ("%## M???? Street", "%# O?? H??? Road", "%### P??? Ave"),
        ("lives at ", "ship to ", *_NEUTRAL_CONTEXTS),
    ),
)
_TEXT_PREFIXES = (
    "",
    "????? ?? ??????. ",
    "Thanks.\n",
    "As ???? said, ",
    "?? ??????? ???? ",
    "Your order is here. Now ",
)
_TEXT_SUFFIXES = ("", ".", ", ?????", " ????? ???.", "\nRegards", " or so", ")")


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 12_000
) -> DataFrame:
    """Generate ``(text, spans)`` rows for ``train_pii_model``, to use alone or with your own labelled data."""
    templates = [
        make_struct(
            kind=kind,
            shapes=string_array_literal(formats),
            cues=string_array_literal(contexts),
        )
        for kind, formats, contexts in EXAMPLE_TEMPLATES
    ]
    seed = F.col("id")
    template = F.col("recipe")
    value = F.col("value")
    rows = spark.range(n_examples, numPartitions=2).withColumn(
        "recipe", seeded_choice(seed, "recipe", F.array(*templates))
    )
    rows = rows.select(
        template.kind.alias("kind"),
        fill(seed, seeded_choice(seed, "shape", template.shapes)).alias("value"),
        fill(
            -seed,
            F.concat(
                seeded_choice(seed, "opening", _TEXT_PREFIXES),
                seeded_choice(seed, "cue", template.cues),
            ),
        ).alias("before"),
        fill(seed + n_examples, seeded_choice(seed, "ending", _TEXT_SUFFIXES)).alias(
            "after"
        ),
    )

    # Choose the last digit so that card numbers pass the Luhn check and other long numbers fail it.
    is_card = F.col("kind").eqNullSafe("card")
    variants = F.transform(
        string_array_literal(list("0123456789")),
        lambda digit: F.regexp_replace(value, F.lit("[0-9]$"), digit),
    )
    adjusted_value = F.get(
        F.filter(
            variants, lambda number: passes_luhn(extract_digits(number)) == is_card
        ),
        0,
    )
    rows = rows.withColumn(
        "value",
        F.coalesce(
            F.when(F.length(extract_digits(value)) >= 15, adjusted_value), value
        ),
    )

    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length(value)).alias("end")
    )
    spans = F.filter(F.array(span), lambda x: x["kind"].isNotNull())
    return rows.select(
        F.concat("before", value, "after").alias("text"), spans.alias("spans")
    )
