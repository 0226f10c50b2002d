import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from casemill.operators import drug_pairs, drug_statistics, sketches
from casemill.operators.name_families import build_name_families
from tests.support import make_df, make_labels_df, get_physical_plan, values

KEYED_REPORT_SCHEMA = (
    "report_id bigint, seriousnesshospitalization int, drug_keys array<string>"
)


def test_pair_counts_are_exact_for_reports_with_many_drugs(spark):
    rng = random.Random(5)
    keys = [f"K{i:03d}" for i in range(130)]
    long_key_lists = [
        keys[:100],
        keys[30:],
        keys[:100],
        [f"rare {n}" for n in range(3000)],
    ]
    key_lists = long_key_lists + [rng.sample(keys, 3) for _ in range(200)]
    rows = [
        (report_id, report_id % 2, drug_keys)
        for report_id, drug_keys in enumerate(key_lists)
    ]
    report_counts = Counter()
    hospitalized_counts = Counter()
    for _, hospitalized, drug_keys in rows[:3] + rows[4:]:
        for pair in combinations(sorted(drug_keys), 2):
            report_counts[pair] += 1
            hospitalized_counts[pair] += hospitalized
    pairs_df = drug_pairs.compute_pair_hospitalization_rates(
        make_df(spark, rows, KEYED_REPORT_SCHEMA)
    )
    expected = sorted(
        (*pair, n, hospitalized_counts[pair])
        for pair, n in report_counts.items()
        if n >= 2
    )
    assert values(pairs_df, "key_a", "key_b", "n_reports", "n_hospitalized") == expected


def test_single_large_report_does_not_cause_pair_explosion(spark):
    keys = [f"K{i:05d}" for i in range(20_000)]
    rows = [(-1, 1, keys), *[(i, 0, keys[i : i + 2]) for i in range(0, len(keys), 2)]]
    pairs_df = drug_pairs.compute_pair_hospitalization_rates(
        make_df(spark, rows, KEYED_REPORT_SCHEMA)
    )
    assert values(pairs_df) == [
        (*drug_keys, 2, 1, 0.5, 0.5, 0.5) for _, _, drug_keys in rows[1:]
    ]


def test_finds_frequent_keys_in_long_tail_distribution(spark):
    counts = {"hot": 10_000, "at the limit": 300, "too rare": 149}
    n_reports = 30_000
    rows = [
        (n, 0, [f"once {n}", *[key for key, count in counts.items() if n < count]])
        for n in range(n_reports)
    ]
    actual = values(
        drug_statistics.find_frequent_keys(
            make_df(spark, rows, KEYED_REPORT_SCHEMA).repartition(2)
        )
    )
    frequent_keys = ("at the limit", "hot")
    assert actual == [(key, counts[key], n_reports) for key in frequent_keys]


def test_empty_input_has_no_frequent_keys(spark):
    assert (
        values(
            drug_statistics.find_frequent_keys(make_df(spark, [], KEYED_REPORT_SCHEMA))
        )
        == []
    )
    assert (
        values(
            drug_statistics.find_frequent_keys(
                make_df(spark, [(0, 0, [])], KEYED_REPORT_SCHEMA)
            )
        )
        == []
    )


def test_monthly_sketches_roll_up_to_yearly_and_overall_counts(spark):
    rng = random.Random(6)
    dates = [date(2021, 1, 31), date(2021, 2, 1), date(2022, 1, 1), None]
    rows = [
        (
            rng.choice(dates),
            str(rng.randrange(20_000)),
            [f"K{rng.randrange(9_000)}", "hot"],
        )
        for _ in range(30_000)
    ]
    rows += [(date(2023, 5, 5), None, []), (date(2024, 5, 5), "", [])]
    rows_by_period = defaultdict(list)
    for row in rows:
        for period in (
            "all",
            *([f"{row[0]:%Y}", f"{row[0]:%Y-%m}"] if row[0] else ["unknown"]),
        ):
            rows_by_period[period].append(row)
    reports_df = make_df(
        spark, rows, "receivedate date, safetyreportid string, drug_keys array<string>"
    )
    summaries_df = sketches.monthly_summaries(reports_df)
    assert values(sketches.estimate_distinct_counts_by_period(summaries_df)) == [
        (
            period,
            len(period_rows),
            pytest.approx(
                len({key for _, _, keys in period_rows for key in keys}), rel=0.05
            ),
            pytest.approx(
                len({case_id for _, case_id, _ in period_rows} - {None}), rel=0.05
            ),
        )
        for period, period_rows in sorted(rows_by_period.items())
    ]


def test_name_families_link_labels_transitively_without_python_udfs(
    spark, computed_plans
):
    labels_df = make_labels_df(
        spark,
        *[{"generic_name": a, "brand_name": b} for a, b in ("dc", "cb", "be", "ea")],
    )
    families_df = build_name_families(labels_df)
    assert values(families_df, "drug_key", "family_key") == [
        (key, "A") for key in "ABCDE"
    ]
    assert len(computed_plans) > 4 and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(families_df) + "".join(computed_plans)
    )
