import json
import re

import pytest
from casemill.jobs import merging
from casemill.operators import enrichment, label_matching
from casemill.schemas import CACHE_SCHEMA, CSV_LINE_SCHEMA, LABEL_SCHEMA, WARNING_FLAG
from casemill.workspace import stage
from tests.support import make_df, make_labels_df, get_physical_plan, report, values


def make_keys_df(spark, *keys):
    return make_df(spark, [(key,) for key in keys], "drug_key string")


def fail_on_lookup(keys_df):
    raise AssertionError("No key should need a lookup")


def test_only_boxed_warning_fields_set_warning_flag(spark):
    labels_with_warning = [
        {"boxed_warning": ["", "risk"]},
        {"boxed_warning": "risk", "openfda": "none"},
        {"boxed_warning": [" "], "black_box_warning": "risk"},
        {"openfda": {"has_black_box_warning": ["no", "yes"]}},
    ]
    labels_without_warning = [
        {"openfda": {"has_black_box_warning": " YES "}},
        {"openfda": {"has_black_box_warning": True}},
        {"boxed_warning": [1, ["risk"]], "black_box_warning": {"text": "risk"}},
        {"boxed_warning": [], "warnings": ["black box"]},
        [{"boxed_warning": "risk"}],
        None,
    ]
    flags = values(
        label_matching.parse_label_warnings(
            make_labels_df(spark, *labels_with_warning, *labels_without_warning)
        )
    )
    assert [flag for _, flag in flags] == [1] * len(labels_with_warning) + [0] * len(
        labels_without_warning
    )


def test_lookup_ranks_matches_by_field_priority_then_lowest_label_id(spark):
    labels_df = make_labels_df(
        spark,
        {"openfda": {"brand_name": ["Alpha"]}, "boxed_warning": "risk"},
        {
            "openfda": {
                "generic_name": ["sodium alpha-beta", "gamma"],
                "substance_name": ["delta"],
            }
        },
        {
            "openfda": {"generic_name": "ALPHA"},
            "brand_name": "old name",
            "boxed_warning": "risk",
        },
    )
    unmatched_keys = ["BETA ALPHA", "BETA GAMMA", "SODIUM BETA", "ALP", "DELTA", "?"]
    keys_df = make_keys_df(spark, "ALPHA", "alpha, beta", "OLD", *unmatched_keys)
    lookup_df = label_matching.lookup_labels(
        keys_df, label_matching.tokenize_label_names(labels_df)
    )
    assert values(lookup_df.dropna()) == [
        ("ALPHA", "openfda.generic_name", 1, 0),
        ("OLD", "brand_name", 2, 1),
        ("alpha, beta", "openfda.generic_name", 1, 0),
    ]
    assert lookup_df.filter("label_id IS NULL AND has_warning = 0").count() == len(
        unmatched_keys
    )
    assert "NestedLoop" not in get_physical_plan(
        lookup_df
    ) and "Cartesian" not in get_physical_plan(lookup_df)


def test_lookup_matches_key_at_end_of_long_name(spark):
    words = [f"w{i}" for i in range(5000)]
    names_df = label_matching.tokenize_label_names(
        make_labels_df(
            spark, {"generic_name": " ".join(words), "boxed_warning": "risk"}
        )
    )
    lookup_df = label_matching.lookup_labels(
        make_keys_df(spark, " ".join(words[-300:]), words[-1]), names_df
    )
    assert values(lookup_df, "has_warning") == [(1,), (1,)]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_flag_is_set_by_any_warning_key_and_never_cleared(request, session):
    spark = request.getfixturevalue(session)
    df = make_df(
        spark,
        [
            (0, 0, ["A", "B", "C"]),
            (1, 0, ["B"]),
            (2, 0, []),
            (3, 1, ["B", "X"]),
            (4, None, ["a"]),
            (5, None, ["A"]),
        ],
        f"id bigint, {WARNING_FLAG} int, drug_keys array<string>",
    )
    flagged_df = enrichment.count_warning_keys(
        df, make_df(spark, [("A", 1), ("B", 0), ("C", 1)], CACHE_SCHEMA), "id"
    )
    assert values(flagged_df) == [
        (0, 1, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 0),
        (4, None, 0),
        (5, 1, 1),
    ]


def test_recomputes_flag_for_report_with_many_keys(spark):
    keys = [f"K{i}" for i in range(50_000)]
    df = make_df(
        spark,
        [(0, keys), (1, keys[1:3]), (2, keys[-1:])],
        "id bigint, drug_keys array<string>",
    )
    comparison_rows = [("K1", 1, 0), ("K2", 1, 0), (keys[-1], 1, 1)]
    comparison_df = make_df(
        spark, comparison_rows, "drug_key string, old_value int, new_value int"
    )
    assert values(enrichment.recompute_affected_flags(df, comparison_df, "id")) == [
        (0, 2, 1),
        (1, 2, 0),
    ]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_candidate_phrases_are_pruned_by_lookup_key_prefix(request, session):
    spark = request.getfixturevalue(session)
    words = [f"W{i}" for i in range(400)]
    names_df = label_matching.tokenize_label_names(
        make_labels_df(spark, {"generic_name": " ".join(words)})
    )

    def count_phrases(*keys):
        return label_matching.generate_candidate_phrases(
            names_df, label_matching.with_phrases(make_keys_df(spark, *keys))
        ).count()

    assert count_phrases("UNKNOWN W1") == 0
    assert count_phrases(*[" ".join(words[:length]) for length in range(1, 201)]) == 200


def make_flat_df(spark, *rows):
    return make_df(
        spark, rows, f"report_id long, {WARNING_FLAG} int, drug_keys array<string>"
    )


def test_cache_export_writes_standalone_json_files_and_overwrites_previous_export(
    spark, tmp_path
):
    def export_and_read(entries):
        merging.export_cache_files(
            make_df(spark, entries.items(), CACHE_SCHEMA),
            str(tmp_path),
            keys_per_file=2,
        )
        return [
            file.read_text(encoding="utf-8")
            for file in tmp_path.rglob("*")
            if file.is_file()
        ]

    for entries in (
        {"": 0, " é錠 ": 1, 'a"\\b': 1, "a\nb": 0, "%s": 1, "A": 0},
        {"A": 1},
        {},
    ):
        bodies = export_and_read(entries)
        assert sorted(
            entry for body in bodies for entry in json.loads(body).items()
        ) == sorted(entries.items())
        assert len(bodies) > 1
        assert all(
            body == json.dumps(json.loads(body), indent=2, ensure_ascii=False)
            for body in bodies
        )
