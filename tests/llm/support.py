"""Helpers for building small synthetic test corpora."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "the ing an ed or sh wh ly st ble".split(),
    "bb": "ein ung sch lich keit ü ö tz pf zu".split(),
    "cc": "ción ñ ado mente ez rr ll ja í ó".split(),
    "dd": "ка ло ми ст ён ць ра ду жи но".split(),
}


def prose(seed, words, lang="aa"):
    """Generate synthetic multiline prose. Texts with different seeds share no long passages."""
    rng = random.Random(f"{seed}{lang}")
    separators = [" "] * 14 + [", ", ". ", ".\n"]
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return "".join(token + rng.choice(separators) for token in tokens).strip()


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs or from texts, which get zero-based IDs."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(3)


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


# Nulls, blanks, duplicate rows and IDs, non-Latin scripts, control characters and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "Two WORDS"),
    (6, "12 + 34 = 46 ?!"),
    (None, prose("no id", 80)),
    (None, None),
    (7, prose("twice", 90)),
    (7, prose("twice", 90)),
    (7, prose("same id", 70, "bb")),
    (
        -(2**63),
        "İstanbul ÉTÉ été 漢字かな 🙂 a b\x1cc\x85d \x00\x00 <|endoftext|> <s> ▁x",
    ),
    (2**63 - 1, prose("long", 40_000, "cc")),
    (8, "a" * 30_000),
    (9, "spam and eggs\n" * 300),
]
