import json
import logging

import pytest

from casemill.cli import EXIT_NOT_READY, main
from casemill.plans.catalog import QUERIES
from casemill.schemas import WARNING_FLAG
from casemill.sources.dataset_files import load_dataset
from casemill.sources.outputs import Outputs
from casemill.streaming.ingest import PageIngest
from tests.support import (
    make_labels_df,
    make_page_json,
    report,
    make_reports_df,
    values,
)


@pytest.fixture(autouse=True)
def restore_log_level(caplog):
    caplog.set_level(logging.INFO, "casemill")


def test_end_to_end_from_page_files_to_readiness_check(spark, tmp_path, capsys):
    (
        pages_dir,
        archive_dir,
        labels_dir,
        cache_dir,
        build_dir,
        enriched_dir,
        profile_dir,
    ) = (
        str(tmp_path / name)
        for name in ("pages", "archive", "labels", "cache", "built", "again", "profile")
    )
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "batch_0.json").write_text(
        make_page_json(report(0, "risky"), report(1, "safe", occurcountry="US\n"))
    )
    make_labels_df(
        spark, {"generic_name": "risky", "boxed_warning": "risk"}
    ).write.parquet(labels_dir)
    lookup_args = ["--labels", labels_dir, "--cache", cache_dir]

    assert main(["archive", pages_dir, archive_dir]) == 0
    assert main(["build", archive_dir, build_dir, *lookup_args]) == 0
    assert (
        main(
            [
                "enrich-csv",
                Outputs(spark, build_dir).path("unenriched.csv"),
                enriched_dir,
                *lookup_args,
            ]
        )
        == 0
    )
    assert values(load_dataset(spark, build_dir), WARNING_FLAG) == [(0,), (1,)]
    assert values(load_dataset(spark, enriched_dir)) == values(
        load_dataset(spark, build_dir)
    )
    assert main(["discover", build_dir, profile_dir]) == EXIT_NOT_READY
    assert "'n_rows': 2" in capsys.readouterr().out
    assert (
        main(
            [
                "discover",
                build_dir,
                profile_dir,
                "--format",
                "parquet",
                "--id-column",
                "report_id",
            ]
        )
        == EXIT_NOT_READY
    )
    assert values(
        Outputs(spark, profile_dir).read("head_rows"), "row_no", "report_id"
    ) == [(1, 0), (2, 1)]


def test_imported_cache_is_used_until_refreshed(spark, tmp_path, output):
    reports_dir, labels_dir, cache_dir, table_dir = (
        str(tmp_path / name) for name in ("reports", "labels", "cache", "table")
    )
    (tmp_path / "saved.json").write_text('{"SAFE": 1}')
    make_reports_df(spark, report(0, "safe")).write.parquet(reports_dir)
    make_labels_df(spark, {"generic_name": "safe"}).write.parquet(labels_dir)
    lookup_args = ["--labels", labels_dir, "--cache", cache_dir]

    assert main(["import-cache", str(tmp_path / "saved.json"), cache_dir]) == 0
    assert main(["enrich-reports", reports_dir, table_dir, *lookup_args]) == 0
    assert main(["refresh", reports_dir, table_dir, output, *lookup_args]) == 0
    assert values(Outputs(spark, output).read("changed_reports")) == [(0, 1, 0, 1)]


def test_watch_pages_ingests_valid_pages(spark, tmp_path, output):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "batch_0.json").write_text(make_page_json({}))
    assert main(["watch-pages", str(tmp_path / "pages"), output]) == 0
    ingest = PageIngest(spark, output)
    assert ingest.rows().count() == 1 and ingest.unreadable_pages().isEmpty()


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, output, capsys):
    assert main(["discover", str(tmp_path / "absent"), output]) == 1
    assert "no dataset" in capsys.readouterr().err


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert (
        all(f"{name}: " in help_text for name in QUERIES) and ": None" not in help_text
    )
