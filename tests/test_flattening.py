import json

from pyspark.sql import functions as F

from casemill.functions.drug_names import normalize_name, unpack_keys
from casemill.functions.text import parse_decimal, parse_int, tokens
from casemill.operators import features, pages
from casemill.sources.tables import read_table
from tests.support import (
    drug,
    make_files_df,
    make_df,
    make_page_json,
    get_physical_plan,
    report,
    make_reports_df,
    values,
)


def evaluate(spark, column_fn, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_normalize_name_strips_doses_qualifiers_and_extra_whitespace(spark):
    expected = {
        "METFORMIN HCL 500MG TABLET": "METFORMIN HCL TABLET",
        " aspirin 81 mg ": "ASPIRIN",
        "CO-TRIMOXAZOLE": "CO",
        "INSULIN 100 UNITS/ML": "INSULIN",
        "(UNKNOWN)": "",
        "500MG": "",
        "DRUG 2.5MG": "DRUG 2.",
        "HYDROCORTISONE 1% CREAM": "HYDROCORTISONE 1% CREAM",
        "LIDO 5%GEL": "LIDO GEL",
        "VITAMIN B12": "VITAMIN B12",
        "É5MG": "É5MG",
        "a\tb\xa0 c": "A B C",
        "A  B": "A B",
        "PLAIN\n": "PLAIN",
        "5 10MG MG": "5 MG",
        "groß ٥mg": "GROSS",
        None: None,
    }
    assert evaluate(spark, normalize_name, expected) == expected


def test_numeric_parsers_accept_only_plain_decimal_notation(spark):
    integers = {
        "2": 2,
        "02": 2,
        "\xa0-4 ": -4,
        "3.0": None,
        "x": None,
        "": None,
        "2147483648": None,
        "٣": None,
    }
    decimals = {
        " 52 ": 52.0,
        "-0.5": -0.5,
        "5.": None,
        ".5": None,
        "1e2": None,
        "NaN": None,
        "6,5": None,
        "5d": None,
    }
    assert evaluate(spark, parse_int, integers) == integers
    assert evaluate(spark, parse_decimal, decimals) == decimals


def test_tokenizes_text_and_unpacks_delimited_keys(spark):
    assert evaluate(spark, tokens, ["é-b12, (x_y)", "?"]) == {
        "é-b12, (x_y)": ["É", "B12", "X", "Y"],
        "?": [],
    }
    assert evaluate(spark, unpack_keys, [" a b\t||A|A| ", None]) == {
        " a b\t||A|A| ": ["a b", "A", "A"],
        None: [],
    }


def test_drug_key_uses_first_populated_name_field(spark):
    cases = [
        (drug("m", generic_name=["g", "h"], brand_name=["b"]), "generic_name", "G"),
        (drug("m", generic_name="g"), "generic_name", "G"),
        (drug("m", generic_name='["g"]'), "generic_name", '["G"]'),
        (drug("m", generic_name=[], brand_name=["b"]), "brand_name", "B"),
        (
            drug("m", generic_name=" ", brand_name=None, substance_name=["s"]),
            "substance_name",
            "S",
        ),
        (drug("m", generic_name=[""], brand_name=["b"]), "generic_name", ""),
        (drug("m", generic_name=[None], brand_name=["b"]), "generic_name", ""),
        (drug("m", generic_name="500mg", brand_name=["b"]), "generic_name", ""),
        (drug("m"), "medicinalproduct", "M"),
        (drug("\xa0"), None, None),
        (None, None, None),
    ]
    files_df = make_files_df(
        spark,
        {
            "batch_0.json": make_page_json(
                {"patient": {"drug": [case[0] for case in cases]}}
            )
        },
    )
    keys_df = features.extract_drug_entry_keys(pages.parse_page_reports(files_df))
    assert values(keys_df) == [
        (0, position, *case[1:]) for position, case in enumerate(cases)
    ]


def test_flattens_each_page_report_to_one_row(spark):
    full_report = {
        "seriousnesshospitalization": 1,
        "occurcountry": "FR",
        "primarysource": {"qualification": "1"},
        "patient": {
            "patientonsetage": "64",
            "patientsex": "2",
            "reaction": [{"reactionoutcome": "5"}, {"reactionoutcome": 6}, {}],
            "drug": [
                drug("aspirin", role="2", route="042"),
                drug(route="048", generic_name=["warfarin 5mg"]),
                drug("Warfarin (oral)", role=" 1 "),
            ],
        },
    }
    flat_df = features.flatten_reports(
        pages.parse_page_reports(
            make_files_df(
                spark, {"batch_300.json": make_page_json(full_report, {}, None)}
            )
        )
    )
    empty_report_values = (None, 0, 0, None, 0, None, None, None, None, 0, 0, 0, [])
    assert values(flat_df) == [
        (300, 64.0, 3, 3, 6, 2, "2", "1", "048", "FR", 0, 1, 1, ["WARFARIN"]),
        (301, *empty_report_values),
        (302, *empty_report_values),
    ]


def test_type_mismatch_does_not_affect_other_fields_or_reports(spark):
    body = json.dumps(
        {
            "results": [
                {"occurcountry": "FR", "primarysource": "doctor"},
                5,
                {"occurcountry": "DE"},
            ]
        }
    )
    reports_df = pages.parse_page_reports(make_files_df(spark, {"batch_0.json": body}))
    assert values(reports_df, "report_id", "occurcountry") == [
        (0, "FR"),
        (1, None),
        (2, "DE"),
    ]


def test_suspect_drugs_take_precedence_for_route_and_keys(spark):
    reports_df = make_reports_df(
        spark,
        report(
            0,
            drug("b", role="2", route="001"),
            drug("a", role="01", route="002"),
            drug("b", role=None),
        ),
        report(1, drug(None), drug("named", role="2", route="001")),
        report(2, drug("x", role="2", route="001"), drug("a"), drug("b", route="048")),
        report(3, None, drug("a", role="3", route="001")),
    )
    flat_df = features.flatten_reports(reports_df)
    assert values(
        flat_df, "report_id", "nb_suspect_drugs", "route_of_admin", "drug_keys"
    ) == [
        (0, 0, "001", ["B", "A"]),
        (1, 1, None, []),
        (2, 2, None, ["A", "B"]),
        (3, 0, None, ["A"]),
    ]


def test_worst_outcome_is_max_code_and_gravest_outcome_ranks_fatal_first(spark):
    outcomes = [["2", "x", "3.0", None], ["9", "10"], ["5", "6"], ["6", "0"], []]
    reports_df = make_reports_df(
        spark,
        *[report(report_id, outcomes=codes) for report_id, codes in enumerate(outcomes)]
    )
    joined_df = features.flatten_reports(reports_df).join(
        features.compute_refined_features(reports_df), "report_id"
    )
    assert values(
        joined_df,
        "report_id",
        "nb_reactions",
        "worst_reaction_outcome",
        "gravest_outcome",
    ) == [
        (0, 4, 2, 2),
        (1, 2, 10, None),
        (2, 2, 6, 5),
        (3, 2, 6, 6),
        (4, 0, None, None),
    ]


def test_converts_age_to_years_by_unit_code(spark):
    thirty_years = [
        ("3", "800"),
        ("30", None),
        ("360", " 802"),
        ("10957.5", "804"),
        ("262980", "805"),
    ]
    ages = [*thirty_years, ("30", "?"), (None, "801")]
    reports_df = make_reports_df(
        spark,
        *[
            report(report_id, age=age, unit=unit)
            for report_id, (age, unit) in enumerate(ages)
        ]
    )
    assert (
        values(features.compute_refined_features(reports_df), "age_years")
        == [(None,)] * 2 + [(30.0,)] * 5
    )


def test_flattening_avoids_shuffles_and_python_udfs_and_prunes_unused_fields(
    spark, small_tables
):
    flat_df = features.flatten_reports(
        read_table(spark, small_tables, "safety_reports")
    )
    assert "Exchange" not in get_physical_plan(
        flat_df
    ) and "Python" not in get_physical_plan(flat_df)
    scan = (
        flat_df.drop("drug_keys")
        ._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .apply(0)
    )
    assert not {"openfda", "reactionmeddrapt", "sender"} & set(
        scan.requiredSchema().json().split('"')
    )


def test_filters_do_not_reparse_page_json(spark, small_tables):
    parsed_df = pages.parse_pages(read_table(spark, small_tables, "report_pages"))
    keys_df = features.explode_drug_keys(
        features.flatten_reports(
            pages.unnest_pages(parsed_df.filter(pages.is_readable()))
        )
    )
    assert get_physical_plan(keys_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")
