"""Check queries against hand-computed results for five reports, five dataset rows and four API calls."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from itertools import combinations
from math import nan, sqrt

import pytest

from casemill.plans.catalog import QUERIES
from casemill.schemas import DATASET_COLUMNS, TARGET, WARNING_FLAG
from tests.awkward_tables import write_tables
from tests.support import (
    collect_result,
    assert_same_result,
    make_dataset_row,
    drug,
    make_page_json,
    report,
)

JAN_5 = date(2021, 1, 5)
JAN_20 = date(2021, 1, 20)
MARCH = date(2022, 3, 1)
T_0, T_30, T_60, T_90 = (
    datetime(2026, 3, 1, 0, *divmod(seconds, 60)) for seconds in (0, 30, 60, 90)
)
AGE, DRUGS, _, OUTCOME, _, SEX, REPORTER, ROUTE, COUNTRY, _, CONCOMITANT, _ = (
    DATASET_COLUMNS
)


def with_reaction_term(term, safety_report):
    for reaction in safety_report["patient"]["reaction"]:
        reaction["reactionmeddrapt"] = term
    return safety_report


def call(call_id, run_id, called_at, status, key=None):
    return (
        call_id,
        run_id,
        called_at.replace(tzinfo=UTC),
        "label" if key else "event",
        None if key else 0,
        key,
        None,
        status,
    )


SERIOUS_REPORT = with_reaction_term(
    "Rash",
    report(
        1, drug("alpha", route="048"), "beta", outcomes=["5", "6"], age="6", unit="800"
    ),
)
SERIOUS_REPORT |= {
    "safetyreportid": "a",
    "receivedate": JAN_5,
    "sender": "S",
    "serious": "1",
    TARGET: "1",
}
MILD_REPORT = with_reaction_term(
    "Pain", report(2, "alpha", outcomes=["6"], age="24", unit="802")
)
MILD_REPORT |= {
    "safetyreportid": "b",
    "receivedate": JAN_20,
    "sender": "S",
    "serious": "1",
}
HIGH_RISK_ROW = {
    REPORTER: "1",
    OUTCOME: 6.0,
    WARNING_FLAG: 1,
    CONCOMITANT: 0,
    TARGET: 1,
}
LABELS = [
    {
        "openfda": {"generic_name": ["alpha"], "brand_name": ["Zed"]},
        "boxed_warning": "risk",
    },
    {"openfda": {"generic_name": ["alpha forte"]}},
    {"brand_name": "beta", "generic_name": "zed"},
]
INPUT_TABLES = {
    "safety_reports": [
        SERIOUS_REPORT | {"primarysource": {"qualification": "1"}},
        MILD_REPORT,
        report(
            3,
            "gamma",
            safetyreportid="c",
            receivedate=MARCH,
            seriousnesshospitalization="1",
        ),
        report(4, sender="S"),
        MILD_REPORT | {"report_id": 5},
    ],
    "report_pages": [{"file_name": "batch_300.json", "body": make_page_json({})}],
    "drug_labels": list(enumerate(map(json.dumps, LABELS))),
    "label_cache": [("ALPHA", 0), ("BETA", 1), ("gamma", 1)],
    "dataset_rows": [
        make_dataset_row(1),
        make_dataset_row(2),
        make_dataset_row(
            3, patient_age=70.0, nb_drugs=4, country="NA", **HIGH_RISK_ROW
        ),
        make_dataset_row(
            4,
            patient_age=nan,
            nb_drugs=3,
            country=None,
            seriousnesshospitalization=None,
        ),
        make_dataset_row(5, patient_age=60.0, nb_drugs=1, country="", **HIGH_RISK_ROW),
    ],
    "api_calls": [
        *[call(1, 1, T_30, 200)] * 2,
        call(2, 1, T_60, 503, "ALPHA"),
        call(3, 1, T_90, None, "BETA"),
        call(4, 2, T_90, 404, "BETA"),
    ],
}

COLUMNS_WITH_NULLS = sorted([AGE, COUNTRY, TARGET])
COLUMN_ROLES = ["numeric"] * 5 + ["categorical"] * 6 + ["target"]
COLUMN_TYPES = ["double", "int", "int", "double", "int", *["string"] * 4, *["int"] * 3]
CORRELATIONS = {
    (AGE, DRUGS): 22.5 / sqrt(275 * 4.75),
    (AGE, OUTCOME): 75 / sqrt(275 * 25),
    (DRUGS, OUTCOME): 156**-0.5,
}
UNSET_SERIOUSNESS_FLAGS = (
    "death",
    "lifethreatening",
    "disabling",
    "congenitalanomali",
    "other",
)
EXPECTED_DRIFT = [
    1.0,
    1 / 3,
    1.0,
    1.0,
    1 / 3,
    0.0,
    1 / 3,
    1 / 3,
    0.0,
    1 / 3,
    0.0,
    2 / 3,
]
NULL_CODES = (None, None, None, None)

EXPECTED_RESULTS = {
    "cache_coverage": [(5, 3, 2, 1)],
    "uncached_keys": [("GAMMA", 1, 3)],
    "drug_report_index": [
        *[("ALPHA", 1, 1, 3), ("ALPHA", 2, 2, 3), ("ALPHA", 5, 3, 3)],
        *[("BETA", 1, 1, 1), ("GAMMA", 3, 1, 1)],
    ],
    "hospitalization_by_warning": [
        (0, 0, 3, 75.0),
        (0, 1, 1, 25.0),
        (1, 0, 0, 0.0),
        (1, 1, 1, 100.0),
    ],
    "append_reports": [
        ("stored", 1, 6.0, 2, 2, 6, 2, None, "1", "048", None, 0, 0, 1, "ALPHA|BETA"),
        *[
            ("stored", report_id, 24.0, 1, 1, 6, 1, *NULL_CODES, 0, 0, 0, "ALPHA")
            for report_id in (2, 5)
        ],
        ("stored", 3, None, 1, 0, None, 1, *NULL_CODES, 0, 0, 1, "GAMMA"),
        ("stored", 4, None, 0, 0, None, 0, *NULL_CODES, 0, 0, 0, ""),
        ("fetched", 300, None, 0, 0, None, 0, *NULL_CODES, 0, 0, 0, ""),
    ],
    "label_conflicts": [("ALPHA", 2, 1, 1, 3)],
    "label_match_coverage": [
        *[("openfda.generic_name", 1, 1, 3), ("openfda.brand_name", 0, 0, 0)],
        *[("generic_name", 0, 0, 0), ("brand_name", 1, 0, 1), ("none", 1, 0, 1)],
    ],
    "documented_features": [
        *[(1, 60.0, 1, 5, 1), (2, 2.0, 1, 6, 1), (5, 2.0, 1, 6, 1)],
        *[(3, None, 0, None, 0), (4, None, 0, None, 0)],
    ],
    "drug_hospitalization_odds": [
        ("ALPHA", 1, 3, 1, 1 / 3, 0.5),
        *[(key, 0, 1, 1, 1.0, None) for key in ("BETA", "GAMMA")],
    ],
    "drug_reaction_signals": [
        ("ALPHA", "Rash", 1, 1, 0.6, 1.5 / 1.1),
        ("ALPHA", "Pain", 2, 0, 1.2, 2.5 / 1.7),
        ("BETA", "Rash", 1, 1, 0.2, 1.5 / 0.7),
    ],
    "drug_name_families": [
        *[(key, "ALPHA", 3, 1) for key in ("ALPHA", "BETA", "ZED")],
        ("ALPHA FORTE", "ALPHA FORTE", 1, 0),
    ],
    "leakage_audit": [
        ("serious", 3, 2, 1 / 3, 0.5, 0.5),
        *[
            (f"seriousness{name}", 0, 5, None, 0.4, 0.0)
            for name in UNSET_SERIOUSNESS_FLAGS
        ],
    ],
    "completeness_by_sender": [
        ("S", 4, 2, 25.0, 25.0, 75.0, 24.0),
        (None, 1, 1, 100.0, 100.0, 100.0, None),
    ],
    "redelivered_reports": [("b", 2, 5, 2)],
    "case_split_leakage": [(3, 1, 1, 1, 100.0)],
    "feature_drift": [
        (name, 2022, 1, 3, distance)
        for name, distance in zip(DATASET_COLUMNS, EXPECTED_DRIFT)
    ],
    "monthly_readiness": [
        ("2021-01", 3, 1 / 3, 1 / 3, 100.0, 1, False),
        ("2022-03", 1, 1.0, 0.0, 100.0, 0, False),
        ("unknown", 1, 0.0, 0.0, 100.0, 0, False),
    ],
    "stream_class_balance": [
        ("2021-01", 3, 1, 1 / 3, False),
        ("2022-03", 1, 1, 1.0, False),
        ("unknown", 1, 0, 0.0, False),
    ],
    "stream_drug_key_totals": [
        ("ALPHA", 3, 1, JAN_5, JAN_20),
        ("BETA", 1, 1, JAN_5, JAN_5),
        ("GAMMA", 1, 1, MARCH, MARCH),
    ],
    "schema_info": [
        (
            name,
            position,
            COLUMN_ROLES[position],
            COLUMN_TYPES[position],
            4 if name in COLUMNS_WITH_NULLS else 5,
            5,
        )
        for position, name in enumerate(DATASET_COLUMNS)
    ],
    "missing_profile": [
        *[
            (name, 1, 20.0, rank, rank)
            for rank, name in enumerate(COLUMNS_WITH_NULLS, 1)
        ],
        *[
            (name, 0, 0.0, rank, None)
            for rank, name in enumerate(
                sorted({*DATASET_COLUMNS} - {*COLUMNS_WITH_NULLS}), 4
            )
        ],
    ],
    "describe_categorical": [
        *[
            (SEX, 5, 1, "1", 5),
            (REPORTER, 5, 2, "5", 3),
            (ROUTE, 5, 1, "048", 5),
            (COUNTRY, 4, 3, "US", 2),
        ],
        *[
            (WARNING_FLAG, 5, 2, "0", 3),
            (CONCOMITANT, 5, 2, "1", 3),
            (TARGET, 4, 2, "0", 2),
        ],
    ],
    "top_categories": [
        *[
            (SEX, 1, "1", 5),
            (REPORTER, 1, "5", 3),
            (REPORTER, 2, "1", 2),
            (ROUTE, 1, "048", 5),
        ],
        *[
            (COUNTRY, 1, "US", 2),
            (COUNTRY, 2, "", 1),
            (COUNTRY, 3, "NA", 1),
            (COUNTRY, 4, "nan", 1),
        ],
        *[
            (WARNING_FLAG, 1, "0", 3),
            (WARNING_FLAG, 2, "1", 2),
            (CONCOMITANT, 1, "1", 3),
            (CONCOMITANT, 2, "0", 2),
        ],
    ],
    "duplicate_rows": [(1, 1)],
    "category_codes": [
        *[(row_id, 0, 1, 0, 2, 0, 1, 0) for row_id in (1, 2)],
        *[
            (3, 0, 0, 0, 1, 1, 0, 1),
            (4, 0, 1, 0, -1, 0, 1, -1),
            (5, 0, 0, 0, 0, 1, 0, 1),
        ],
    ],
    "numeric_correlations": [
        (*pair, 4 if AGE in pair else 5, CORRELATIONS.get(pair))
        for pair in combinations(DATASET_COLUMNS[:5], 2)
    ],
    "hospitalization_by_category": [
        *[(*category, 4, 2, 0.5, 1.0) for category in ((SEX, "1"), (ROUTE, "048"))],
        *[
            (*category, 2, 0, 0.0, 0.0)
            for category in ((REPORTER, "5"), (WARNING_FLAG, "0"), (CONCOMITANT, "1"))
        ],
        *[
            (*category, 2, 2, 1.0, 2.0)
            for category in ((REPORTER, "1"), (WARNING_FLAG, "1"), (CONCOMITANT, "0"))
        ],
        *[
            (COUNTRY, "US", 2, 0, 0.0, 0.0),
            (COUNTRY, "NA", 1, 1, 1.0, 2.0),
            (COUNTRY, "", 1, 1, 1.0, 2.0),
        ],
    ],
    "baseline_risk_scores": [
        *[(1, "train", 0, 0.0), (2, "train", 0, 0.0), (3, "train", 1, 1.0)],
        *[(4, "unlabelled", None, 0.0), (5, "test", 1, 1.0)],
    ],
    "review_queue": [(1, JAN_5, 1.0, 1)],
    "call_quota_peaks": [(T_0, 1, 1, 0), (T_60, 3, 3, 0)],
    "failed_lookup_keys": [
        ("ALPHA", 1, 1, T_60, 0, True),
        ("BETA", 2, 1, T_90, 1, False),
    ],
    "collection_run_summary": [
        (1, T_30, T_90, 3, 2.0, 2, 1, 0),
        (2, T_90, T_90, 1, None, 0, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("world"), INPUT_TABLES)
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            lambda query: collect_result(query(spark, data_dir)), QUERIES[name]
        )
        for name in EXPECTED_RESULTS
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(results, name):
    columns, rows = results[name].result()
    assert_same_result((columns, rows), (columns, EXPECTED_RESULTS[name]))
