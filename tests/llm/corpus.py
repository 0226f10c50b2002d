"""Small synthetic corpora: generated words in Latin and Cyrillic scripts, plus edge-case texts."""

import random

from tests.support import make_df

SYLLABLES = {
    "north": [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "nd",
        "ha",
        "at",
        "ing",
        "tion",
        "ble",
        "ly",
        "wh",
    ],
    "south": [
        "ción",
        "os",
        "que",
        "ñ",
        "ado",
        "ez",
        "as",
        "ll",
        "rr",
        "mente",
        "í",
        "ó",
        "ga",
        "bo",
        "ja",
        "ue",
    ],
    "east": [
        "ст",
        "но",
        "ра",
        "ко",
        "ли",
        "про",
        "ть",
        "ен",
        "ов",
        "да",
        "же",
        "ми",
        "ая",
        "ый",
        "чи",
        "бы",
    ],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r",
    "x",
    "\x00",
    "😀",
    "12345",
    "a\N{NO-BREAK SPACE}b",
    "ΟΔΟΣ İ ǅ",
    "中文 文本",
]


def words(seed, n_words, language="north"):
    rng = random.Random(f"{language} {seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(seed, n_words=120, language="north"):
    return " ".join(words(seed, n_words, language))


def documents(spark, texts):
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_sorted_by_id(df, id_column="doc_id"):
    return sorted(df.collect(), key=lambda row: row[id_column])
