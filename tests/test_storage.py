from pathlib import Path
from types import SimpleNamespace

import pytest

from casemill import workspace
from casemill.jobs import discovery
from casemill.jobs.merging import CaseTable
from casemill.operators.pages import parse_page_reports
from casemill.schemas import DATASET_COLUMNS
from casemill.sources.dataset_files import FORMATS, load_dataset
from casemill.sources.outputs import Outputs
from casemill.sources.stored_table import AppendTable, KeyedTable
from tests.support import (
    make_dataset_df,
    make_files_df,
    make_df,
    make_page_json,
    report,
    make_reports_df,
    values,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_upsert_replaces_rows_by_key_across_compaction(spark, output):
    table = KeyedTable(spark, output, ["key"], KEY_VALUE_SCHEMA, compact_after=3)
    assert values(table.read()) == []
    expected = {}
    for changes in ({"a": 1, None: 1}, {"b": 2, None: 2}, {"b": 3}, {"c": 4}, {"a": 5}):
        table.upsert(make_df(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
        assert values(KeyedTable(spark, output, ["key"]).read()) == values(
            make_df(spark, expected.items(), KEY_VALUE_SCHEMA)
        )
    assert len(table.folders()) == 2


def test_uncommitted_upsert_is_ignored_and_overwritten(spark, output):
    table = KeyedTable(spark, output, ["key"], KEY_VALUE_SCHEMA)
    for value in (1, 2):
        table.upsert(make_df(spark, [("a", value)], KEY_VALUE_SCHEMA))
    Path(table.folders()[-1], "_SUCCESS").unlink()
    assert values(table.read()) == [("a", 1)]
    table.upsert(make_df(spark, [("b", 3)], KEY_VALUE_SCHEMA))
    assert values(table.read()) == [("a", 1), ("b", 3)]


def test_replayed_batch_is_appended_once(spark, output):
    for batch_id in (0, 1, 1):
        AppendTable(spark, output, KEY_VALUE_SCHEMA).write_batch(
            make_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id
        )
    assert values(AppendTable(spark, output, KEY_VALUE_SCHEMA).read()) == [
        ("a", 0),
        ("a", 1),
    ]


def test_failed_write_preserves_previous_output(spark, output):
    outputs = Outputs(spark, output)
    with pytest.raises(FileNotFoundError):
        outputs.read("numbers")
    outputs.table("numbers", spark.range(1))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        outputs.table("numbers", spark.range(5).selectExpr("1 div (id - 3) AS id"))
    assert values(outputs.read("numbers")) == [(0,)]


def test_output_can_overwrite_its_own_source_and_preserves_unrelated_files(
    spark, output
):
    outputs = Outputs(spark, output)
    numbers_df = outputs.table("numbers", spark.range(6, numPartitions=6))
    Path(output, "numbers", "_notes.txt").write_text("mine")
    assert values(
        outputs.table("numbers", numbers_df.filter("id > 3").coalesce(1))
    ) == [(4,), (5,)]
    assert outputs.table("numbers", spark.range(9, numPartitions=9)).count() == 9
    assert Path(output, "numbers", "_notes.txt").read_text() == "mine"


def test_scratch_cleans_up_only_temp_data_allocated_in_its_scope(spark):
    result_path = workspace.new_temp_path(spark, "result")
    with workspace.scratch(spark):
        materialized_df = workspace.materialize(spark.range(3))
        result_df = workspace.stage(materialized_df, result_path)
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in materialized_df.inputFiles()
    )
    assert result_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert workspace.new_temp_path(
        make_cluster_session(**{"spark.checkpoint.dir": "hdfs://shared/"}), "x"
    ).startswith("hdfs://shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_cluster_session())


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_overwrites_previous_export_and_round_trips_values(
    spark, output, file_format
):
    texts = [
        "NA",
        "048",
        " padded\t",
        'say "a,b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        '"',
        '""',
        "#",
        "é錠",
        "null",
        " ",
    ]
    edge_case_rows = [{"patient_age": 1e-7}, dict.fromkeys(DATASET_COLUMNS)]
    dataset_df = make_dataset_df(
        spark, *[{"country": text} for text in texts], *edge_case_rows
    )
    discovery.export_dataset(make_dataset_df(spark, {}), output, file_format)
    discovery.export_dataset(dataset_df, output, file_format)
    assert values(load_dataset(spark, output, file_format)) == values(
        dataset_df, *DATASET_COLUMNS
    )


def test_missing_values_are_written_as_empty_fields(spark, output):
    missing_values = {"patient_age": float("nan"), "patient_sex": "", "country": None}
    discovery.export_dataset(make_dataset_df(spark, missing_values), output)
    (csv_file,) = Path(Outputs(spark, output).path("dataset.csv")).glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        ",".join(DATASET_COLUMNS),
        ",2,1,1.0,1,,5,048,,0,1,0",
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_loads_single_csv_file_from_external_tool(spark, tmp_path, line_end):
    csv_file = tmp_path / "dataset.csv"
    csv_file.write_bytes(
        line_end.join(
            [",".join(DATASET_COLUMNS), "58,1,1,6.0,1,2,5,048,NA,0,0,1", ""]
        ).encode()
    )
    assert values(load_dataset(spark, str(csv_file))) == [
        (58.0, 1, 1, 6.0, 1, "2", "5", "048", "NA", 0, 0, 1)
    ]


def test_missing_dataset_raises_file_not_found(spark, tmp_path, output):
    with pytest.raises(FileNotFoundError, match="no dataset"):
        discovery.discover(spark, str(tmp_path / "absent.csv"), output)


def test_merge_keeps_latest_case_version_and_is_idempotent(spark, output):
    def make_case_report(report_id, case_id, version):
        return report(report_id, safetyreportid=case_id, safetyreportversion=version)

    table = CaseTable(spark, output)
    stored_reports = [
        make_case_report(50, "a", 9),
        make_case_report(51, "b", 2),
        make_case_report(52, "b", 2),
        make_case_report(53, "c", 1),
        make_case_report(54, None, 1),
    ]
    table.load_stored(make_reports_df(spark, *stored_reports))
    fetched_page = make_page_json(
        make_case_report(0, "a", "10"),
        make_case_report(1, "b", "x"),
        make_case_report(2, "c", 1),
        make_case_report(3, "d", None),
        make_case_report(4, None, "1"),
    )
    for _ in range(2):
        CaseTable(spark, output).merge_fetched(
            parse_page_reports(make_files_df(spark, {"batch_0.json": fetched_page}))
        )
        assert values(
            table.cases.read(),
            "safetyreportid",
            "safetyreportversion",
            "report_id",
            "merge_action",
        ) == [
            ("a", 10, 0, "updated"),
            ("b", 2, 52, "kept"),
            ("c", 1, 2, "updated"),
            ("d", None, 3, "inserted"),
        ]
        assert values(table.set_aside.read(), "origin", "report_id") == [
            ("fetched", 4),
            ("stored", 54),
        ]
