"""Generate the standard tables by randomly sampling edge-case values. All data is synthetic, and
malformed inputs are intentional."""

import json
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq

from casemill.schemas import LEAKAGE_FIELDS, TARGET
from casemill.sources.checkpoint_csv import HEADER
from casemill.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import make_arrow_table

START_TIME = datetime(2026, 1, 5, 23, 58, tzinfo=timezone.utc)
NAN = float("nan")

DRUG_NAMES = [
    *["ALPHA"] * 8,
    *[
        "alpha 5 mg",
        "Alpha Sodium",
        "SODIUM ALPHA",
        "sodium, beta",
        "BETA-XR",
        "beta | kit",
        "GAMMA/DELTA",
        "DELTA",
    ],
    *[
        "\xa0gamma\tforte ",
        "groß",
        "É5MG",
        "ABC 5%GEL",
        "ABC 2.5MG",
        "5 10MG MG",
        'omega "retard"',
        "omega\\x",
        "錠",
    ],
    *[
        "alpha beta gamma delta",
        "beta gamma",
        "???",
        "(unknown)",
        "500MG",
        "",
        " ",
        None,
    ],
]
CODES = ["1", "1", "1", "2", "2", " 1 ", "1\xa0", " 2", "01", "3", "", " ", None]
OUTCOMES = [
    "1",
    "3",
    "5",
    "6",
    "02",
    " 4 ",
    "10",
    "-1",
    "+2",
    "3.0",
    "x",
    "",
    "99999999999",
    None,
]
AGES = [
    "30",
    "30",
    "71.25",
    " 52 ",
    "-1",
    "+4",
    "0",
    "-0",
    "5.",
    ".5",
    "1e2",
    "NaN",
    "45 years",
    "",
    None,
]


def _random_optional_list(rng, make_item, max_size):
    return rng.choice(
        [None, *[[make_item() for _ in range(size)] for size in range(max_size + 1)]]
    )


def _make_report(rng, bare_names=False):
    def make_names():
        if bare_names and rng.random() < 0.4:
            return rng.choice(DRUG_NAMES)
        return _random_optional_list(rng, lambda: rng.choice(DRUG_NAMES), 2)

    def make_drug():
        openfda = {
            field: make_names()
            for field in ("generic_name", "brand_name", "substance_name")
        }
        entry = {
            "drugcharacterization": rng.choice([*CODES, 1] if bare_names else CODES),
            "drugadministrationroute": rng.choice(["048", "042", "", None]),
            "medicinalproduct": rng.choice(DRUG_NAMES),
            "openfda": rng.choice([openfda, None]),
        }
        return entry if rng.random() < 0.9 else None

    def make_reaction():
        entry = {
            "reactionmeddrapt": rng.choice(["Rash", "rash", "", None]),
            "reactionoutcome": rng.choice(OUTCOMES),
        }
        return entry if rng.random() < 0.9 else None

    patient = {
        "patientonsetage": rng.choice(AGES),
        "patientonsetageunit": rng.choice(
            ["800", "801", " 802", "803", "804", "805", "9", "", None]
        ),
        "patientsex": rng.choice(["1", "2", " 1", None]),
        "reaction": _random_optional_list(rng, make_reaction, 3),
        "drug": _random_optional_list(rng, make_drug, 6),
    }
    return {
        "safetyreportid": rng.choice([*["hot"] * 10, *map(str, range(40)), "", None]),
        "safetyreportversion": rng.choice([1, 1, 2, 10, -1, None]),
        "receivedate": rng.choice(
            [
                date(2019, 1, 1),
                date(2021, 12, 31),
                date(2022, 1, 1),
                date(2023, 6, 5),
                None,
            ]
        ),
        "sender": rng.choice(["Big", "Big", "big", "", None]),
        **{field: rng.choice(CODES) for field in (*LEAKAGE_FIELDS, TARGET)},
        "occurcountry": rng.choice(["US", "NA", "us", "", None]),
        "primarysource": rng.choice(
            [{"qualification": code} for code in ("1", "5", " 3", None)] + [None]
        ),
        "patient": patient if rng.random() < 0.95 else None,
    }


def _make_stored_reports(rng):
    reports = [_make_report(rng) for _ in range(230)]
    near_duplicates = [
        {"patient": patient}
        for patient in (None, {}, {"drug": []}, {"drug": [None]}, {"drug": [{}]})
    ]
    all_reports = reports + rng.choices(reports[:5], k=15) + near_duplicates
    report_ids = rng.sample(range(-50, 10**12), len(all_reports))
    return [
        report | {"report_id": report_id}
        for report, report_id in zip(all_reports, report_ids)
    ]


def _make_page_files(rng):
    def make_api_report():
        overrides = {
            "safetyreportid": rng.choice(["hot", "3", 7, "new", "newer", None]),
            "safetyreportversion": rng.choice(["1", "10", 2, " 11 ", "2.0", "x", None]),
            "receivedate": "20220101",
        }
        return rng.choice(
            [*[_make_report(rng, bare_names=True) | overrides] * 12, {}, None]
        )

    def make_body(n_reports, **json_options):
        return json.dumps(
            {
                "meta": {"results": {}},
                "results": [make_api_report() for _ in range(n_reports)],
            },
            **json_options,
        )

    bodies = {
        "batch_300.json": make_body(40),
        "batch_0600.json": make_body(7, indent=1, ensure_ascii=False),
        "batch_900.json": make_body(5)[:-2],
        "batch_1500.json": "",
        "batch_1800.json": make_body(2) + make_body(2),
        "batch_2100.json": json.dumps({"results": [{}] * 300}),
        "batch_2400.json": json.dumps({"results": [None] * 300}),
        "batch_2700.json": json.dumps({"results": [{}] * 300}),
        "batch_3000.json": make_body(53),
        "batch_3300.json": '{"results": null}',
        "batch_3600.json": json.dumps({"results": [5, "text", make_api_report()]}),
        "batch_3900.json": '{"results": {"a": 1}}',
        "batch_4200.json": '{"results": ""}',
        "batch_4500.json": "{}",
        "batch_4800.json": f"[{make_body(1)}]",
        "batch_5100.json": "null",
        "batch_12000.json": "{'results': []}",
        **dict.fromkeys(
            ["BATCH_0.json", "batch_0.json\n", "batch_.json", "batch_٣.json"],
            make_body(1),
        ),
        "batch_x:y [1].json": "{}",
        **dict.fromkeys(
            [
                ".hidden",
                "_SUCCESS",
                "../batch_0.json",
                "old/batch_0.json",
                "",
                "a%20b.gz",
            ],
            make_body(1),
        ),
    }
    return [(file_name, START_TIME, body) for file_name, body in bodies.items()]


def _make_labels(rng):
    def make_field(choices):
        return rng.choice(
            [
                rng.choice(choices),
                _random_optional_list(rng, lambda: rng.choice(choices), 2),
                None,
            ]
        )

    def make_label_json():
        warnings = ["risk", "", "\xa0\n", 1, True, None]
        flags = ["YES", "yes", " YES", "no", True]
        names = [*DRUG_NAMES[6:], 5]
        openfda = {
            "generic_name": make_field(names),
            "brand_name": make_field(names),
            "has_black_box_warning": make_field(flags),
        }
        return json.dumps(
            {
                "openfda": rng.choice([openfda, {}, "none", [], None]),
                "generic_name": make_field(names),
                "brand_name": make_field(names),
                "boxed_warning": make_field(warnings),
                "black_box_warning": make_field(warnings),
            }
        )

    aliases = [f"link {i * 7 % 23}" for i in range(21)]
    chained_labels = [
        json.dumps({"generic_name": generic, "brand_name": brand})
        for generic, brand in zip(aliases, aliases[1:])
    ]
    valid_json = '{"generic_name": "alpha", "boxed_warning": "risk"}'
    bodies = [
        None,
        "",
        "{}",
        "[]",
        valid_json[:-1],
        valid_json + "}",
        f"[{valid_json}]",
        *[make_label_json() for _ in range(30)],
        *chained_labels,
    ]
    return list(enumerate(bodies))


def _make_cache_files():
    bodies = [
        '{"A": 1, "B": 0, "A": 0, "a": true, " A": "1", "C": 2, "D": null, "E": 1.0, "F": [1], "": 1, "ALPHA": 1}',
        '{"A": 1, "B": 1, "G": false}',
        '{"G": 1, "H": 1}',
        *['{"Z": 1', '{"Z": 1} 1', '[{"Z": 1}]', "", "{}", "[]", "null"],
    ]
    return [
        (f"run_{9 - i}/cache.json", START_TIME + timedelta(days=i // 2), body)
        for i, body in enumerate(bodies)
    ]


def _make_csv_lines(rng):
    def make_numeric_field():
        edge_cases = [
            "",
            '""',
            '"3"',
            " 4 ",
            "+2",
            "6.0",
            "6.00",
            "1.5",
            " ",
            "x",
            "2147483648",
            "1e1",
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.12
            else rng.choice(["0", "0", "1", "7"])
        )

    def make_line():
        text_fields = [
            rng.choice(["048", "NA", " 1", "", '""', '"a,b"', '"a""b"', "a\\", '""""'])
            for _ in range(4)
        ]
        key_choices = ["ALPHA", " ALPHA\t", "alpha", "BETA", "DELTA", "OMEGA", "", " "]
        keys = "|".join(rng.choice(key_choices) for _ in range(3))
        drug_keys_field = rng.choice(
            [keys, keys, f'"{keys}|SODIUM, BETA"', "DELTA", ""]
        )
        return ",".join(
            [
                *[make_numeric_field() for _ in range(5)],
                *text_fields,
                *[make_numeric_field() for _ in range(3)],
                drug_keys_field,
            ]
        )

    valid_prefix = "1,1,1,1,1,1,1,048,US,0,0,0,"
    malformed_lines = [
        "",
        " ",
        HEADER,
        valid_prefix + '"open',
        valid_prefix + 'st"ray',
        valid_prefix + '"a"b',
        valid_prefix + ' "a"',
        valid_prefix + "A,B",
        "1,2",
    ]
    return list(
        enumerate(
            [HEADER, *[make_line() for _ in range(120)], *malformed_lines, "," * 12]
        )
    )


def _make_dataset_row(rng, row_id):
    return (
        row_id,
        rng.choice([0.0, -0.0, 1.0, 31.0, 62.0, 120.0, 120.5, -1.0, NAN, None]),
        rng.choice([1, 1, 2, 3, 0, 62, 31, None]),
        rng.choice([4, None]),
        rng.choice([1.0, 6.0, 2.5, 9.0, NAN, None]),
        rng.choice([0, 1, 5, -1, None]),
        rng.choice(["1", "2", " 1", "nan", "", None]),
        rng.choice(["1", "5", "05", None]),
        rng.choice([*[f"{code:03d}" for code in range(16)], "048\n", "", None]),
        rng.choice(
            [
                "US",
                "NA",
                "us",
                'a,"b"',
                "a\r\nb",
                "a\rb",
                " é ",
                "\\",
                "\U0001f600",
                "￮",
                "#",
                None,
            ]
        ),
        rng.choice([0, 1, 2, 10, -1, None]),
        rng.choice([1, 1, 1, None]),
        rng.choice([0, 0, 0, 1, 1, 2, None]),
    )


def _make_dataset(rng):
    base_rows = [_make_dataset_row(rng, 0)[1:] for _ in range(150)]
    row_ids = rng.sample(range(-99, 999), 400)
    return [
        (row_id, *rng.choice([base_rows[0], *rng.sample(base_rows, 2)]))
        for row_id in row_ids
    ]


def _make_api_calls(rng):
    def make_call(call_id):
        offset_seconds = rng.choice(
            [0, 0, 0, 30, 59.999999, 60, 60.000001, 120, rng.uniform(0, 400)]
        )
        return (
            call_id,
            rng.randrange(6),
            START_TIME + timedelta(seconds=offset_seconds),
            rng.choice(["event", "event", "label", "label", "Event"]),
            rng.choice([0, 300, 600, None]),
            rng.choice(["ALPHA", "BETA", "alpha", "DELTA", "OMEGA", "", None]),
            None,
            rng.choice([200, 404, 429, 500, 500, 503, 503, None]),
        )

    calls = [make_call(call_id) for call_id in range(500)]
    return calls + rng.sample(calls, 60)


def generate_edge_case_rows(seed=7):
    rng = random.Random(seed)
    return {
        "safety_reports": _make_stored_reports(rng),
        "report_pages": _make_page_files(rng),
        "drug_labels": _make_labels(rng),
        "label_cache": [
            ("ALPHA", 0),
            ("BETA", 1),
            ("GAMMA", 1),
            ("delta", 1),
            (" DELTA", 1),
            ("OMEGA", 0),
            ("", 1),
        ],
        "cache_files": _make_cache_files(),
        "checkpoint_lines": _make_csv_lines(rng),
        "dataset_rows": _make_dataset(rng),
        "api_calls": _make_api_calls(rng),
    }


def write_tables(data_dir, rows_by_table):
    """Write all standard tables as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)
