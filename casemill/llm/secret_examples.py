"""Synthetic labelled findings for the starter model. All values are generated; none is or ever was a real credential."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemill.functions.values import make_struct
from casemill.llm.invented import fill, seeded_choice, string_array_literal

_ASSIGNMENT_CONTEXTS = (
    "password=",
    'token = "',
    "API_KEY=",
    "client_secret: ",
    '"apiKey": "',
    "DB_PASSWORD='",
    "Bearer ",
)
_PROSE_CONTEXTS = ("", "???? ?? ", "??????.\n", "see ", "the ")
_IDENTIFIER_CONTEXTS = (
    "commit ",
    "sha256: ",
    'checksum = "',
    "request_id=",
    "etag: ",
    'integrity="',
    "uuid ",
)
_RANDOM_FORMATS = (
    *("~" * n for n in (12, 16, 20, 32, 40, 64)),
    *("&" * n for n in (10, 14, 24, 32, 44)),
)
_PREFIXED_KEY_FORMATS = (
    *("AKIA" + "^" * 16, "ghp_" + "&" * 36, "sk_live_" + "&" * 24),
    *("xoxb-###########-" + "&" * 24, "AIza" + "&" * 35),
)
_DUMMY_VALUES = (
    *(
        "changeme",
        "your_api_key_here",
        "<your-token>",
        "${DB_PASSWORD}",
        "xxxxxxxxxxxxxxxx",
        "********",
        "password123",
    ),
    *(
        "os.environ.get",
        "settings.SECRET_KEY",
        "getAccessToken",
        "REPLACE_WITH_SECRET",
        "undefined",
        "required",
    ),
    *(
        "0" * 32,
        "AKIA" + "X" * 16,
        "AKIA^^^^^^^^^EXAMPLE",
        "ghp_" + "x" * 36,
        "example-token",
        "1234567890",
    ),
)
_BENIGN_NAMES = (
    *(
        "AbstractRequestHandlerFactory2",
        "test_parse_header_with_utf8_input",
        "annual-report-20##-final-version",
    ),
    *(
        "~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~",
        "IMG_20######_######_large",
        "docs/release/v#/getting-started",
    ),
)
_URL_USER_PREFIXES = (
    "postgres://?????:",
    "mysql://root:",
    "https://??????:",
    "redis://:",
    'url = "amqp://????:',
)
_URL_PASSWORDS = tuple(
    f"{fmt}@?????:####/???" for fmt in (*_RANDOM_FORMATS, "S?????##!&&")
)
_DUMMY_URL_PASSWORDS = tuple(
    f"{fmt}@??????"
    for fmt in (*_DUMMY_VALUES, "pass", "password", "<password>", "secret")
)
_PEM_TEMPLATE = "-----BEGIN {0}PRIVATE KEY-----\n{1}-----END {0}PRIVATE KEY-----"
_PRIVATE_KEYS = tuple(
    _PEM_TEMPLATE.format(kind, ("&" * 31 + "+" + "&" * 32 + "\n") * n)
    for kind, n in (("", 1), ("EC ", 3))
)
_DUMMY_PRIVATE_KEYS = tuple(
    _PEM_TEMPLATE.format("RSA ", f"{body}\n")
    for body in ("x" * 64, "X" * 128, "PasteYourPrivateKeyHere", "REPLACEWITHYOURKEY")
)
_PRODUCTION_PATHS = (
    ".env",
    "config/production.yml",
    "src/settings.py",
    "deploy/run.sh",
    "notes.txt",
    "web",
    "",
)
_SAMPLE_PATHS = (
    "tests/fixtures/login.json",
    "docs/example.md",
    ".env.sample",
    "spec/mock_client.js",
)
_ALL_PATHS = (*_PRODUCTION_PATHS, *_SAMPLE_PATHS, "package-lock.json")

# Each entry is (label, value formats, preceding contexts, file paths where the label applies). Label 1 is a secret.
EXAMPLE_TEMPLATES = (
    (1, _RANDOM_FORMATS, _ASSIGNMENT_CONTEXTS, _PRODUCTION_PATHS),
    (
        1,
        (*_RANDOM_FORMATS, "&&&&&!&&&@&&", "S?????##!&&"),
        _ASSIGNMENT_CONTEXTS,
        _PRODUCTION_PATHS,
    ),
    (
        1,
        _PREFIXED_KEY_FORMATS,
        (
            *_ASSIGNMENT_CONTEXTS,
            *_IDENTIFIER_CONTEXTS,
            *_PROSE_CONTEXTS,
            *_PROSE_CONTEXTS,
        ),
        _ALL_PATHS,
    ),
    (1, _URL_PASSWORDS, _URL_USER_PREFIXES, _PRODUCTION_PATHS),
    (1, _PRIVATE_KEYS, (*_ASSIGNMENT_CONTEXTS, *_PROSE_CONTEXTS), _ALL_PATHS),
    (0, _DUMMY_URL_PASSWORDS, _URL_USER_PREFIXES, _ALL_PATHS),
    (0, _DUMMY_PRIVATE_KEYS, (*_ASSIGNMENT_CONTEXTS, *_PROSE_CONTEXTS), _ALL_PATHS),
    (0, _DUMMY_VALUES, (*_ASSIGNMENT_CONTEXTS, *_PROSE_CONTEXTS), _ALL_PATHS),
    (0, _DUMMY_VALUES, _ASSIGNMENT_CONTEXTS, _ALL_PATHS),
    (
        0,
        (*_RANDOM_FORMATS, *_BENIGN_NAMES),
        (*_IDENTIFIER_CONTEXTS, *_PROSE_CONTEXTS),
        _ALL_PATHS,
    ),
    (0, ("test-~~~~~~", "dummy####", "~~~~~~~~"), _ASSIGNMENT_CONTEXTS, _SAMPLE_PATHS),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 6000
) -> DataFrame:
    """Generate ``(path, text, label)`` rows. The label applies to the text's single candidate, if it has one."""
    templates = [
        make_struct(
            label=label,
            shapes=string_array_literal(formats),
            cues=string_array_literal(contexts),
            paths=string_array_literal(paths),
        )
        for label, formats, contexts, paths in EXAMPLE_TEMPLATES
    ]
    seed, template = F.col("id"), F.col("recipe")
    parts = {
        "opening": _PROSE_CONTEXTS,
        "cue": template.cues,
        "shape": template.shapes,
        "ending": ("", '"\n', " ???? ???", "; "),
    }
    text = fill(
        seed,
        F.concat(
            *[seeded_choice(seed, name, options) for name, options in parts.items()]
        ),
    )
    df = spark.range(n_examples, numPartitions=2).withColumn(
        "recipe", seeded_choice(seed, "recipe", F.array(*templates))
    )
    return df.select(
        seeded_choice(seed, "path", template.paths).alias("path"),
        text.alias("text"),
        "recipe.label",
    )
