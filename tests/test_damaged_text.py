"""Fuzz the parsers against Python's json and csv modules using synthetic, deliberately corrupted text."""

import csv
import io
import json
import random

from casemill.jobs.discovery import export_dataset
from casemill.operators import cache_files, pages
from casemill.schemas import CSV_LINE_SCHEMA
from casemill.sources import checkpoint_csv
from casemill.sources.dataset_files import load_dataset
from tests.support import (
    make_dataset_df,
    drug,
    make_files_df,
    make_df,
    make_page_json,
    report,
    values,
)


def generate_corrupted_copies(text, seed):
    """Return every prefix of the text, plus copies with one character deleted, inserted or replaced."""
    rng = random.Random(seed)
    copies = [text[:length] for length in range(len(text) + 1)]
    for _ in range(4000):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice([*"{}[]\",:\\ \n0-e'x\x00", "", ""])
        copies.append(text[:position] + inserted + text[position + rng.randrange(2) :])
    return copies


def parse_json_object(text):
    try:
        document = json.loads(text)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def generate_random_texts(alphabet, seed):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)}
    )


def test_page_is_readable_iff_valid_json(spark):
    def count_reports(body):
        document = parse_json_object(body)
        if document is None or not isinstance(
            document.get("results"), (list, type(None))
        ):
            return None
        return len(document.get("results") or [])

    valid_page = make_page_json(
        report(
            10,
            drug("a", generic_name=["b"], brand_name="c"),
            outcomes=[1],
            unread={"x": "y"},
        ),
        None,
    )
    files = {
        f"batch_{i}.json": body
        for i, body in enumerate(generate_corrupted_copies(valid_page, seed=8))
    }
    expected = {name: count_reports(body) for name, body in files.items()}
    for parse in (pages.page_inventory, pages.parse_pages):
        assert (
            dict(values(parse(make_files_df(spark, files)), "file_name", "n_reports"))
            == expected
        )


def test_cache_file_is_readable_iff_valid_json_object(spark):
    files = {
        str(i): body
        for i, body in enumerate(
            generate_corrupted_copies('{"A B": 1, "C": true, "D": "0"}', seed=9)
        )
    }
    unreadable = values(
        cache_files.find_unreadable_cache_files(make_files_df(spark, files)),
        "file_name",
    )
    assert {files[name] for (name,) in unreadable} == {
        body for body in files.values() if parse_json_object(body) is None
    }


def test_csv_writer_lines_round_trip(spark):
    def to_csv_line(text):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([1, 1, 1, 1, 1, text, 1, 1, 1, 0, 0, 0, text])
        return buffer.getvalue().removesuffix("\r\n")

    texts = generate_random_texts('",\\ \t\naé😀\x00', seed=10)
    parsed_df = checkpoint_csv.parse_csv_lines(
        make_df(spark, enumerate(map(to_csv_line, texts)), CSV_LINE_SCHEMA)
    )
    assert values(
        checkpoint_csv.get_accepted_lines(parsed_df), "patient_sex", "drug_keys"
    ) == [(text, text) for text in texts]


def test_csv_export_round_trips_arbitrary_text(spark, output):
    texts = generate_random_texts(
        '",\\ \t\n\r#aé\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\x00', seed=11
    )
    export_dataset(
        make_dataset_df(spark, *[{"country": text} for text in texts]), output
    )
    assert values(load_dataset(spark, output), "country") == [(text,) for text in texts]
