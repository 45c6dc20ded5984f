"""Synthetic text and edge-case rows for the corpus tests."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

#: Output and intermediate column names used by the operators, plus one name that requires quoting.
COLLIDING_COLUMNS = "score key row place size position lot verdict host sketch fingerprint lang_pred _salt _pieces a.b".split()


def make_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ten", "sur", "ab", "ri", "do", "ne", "pa"),
):
    """Generate reproducible text from words built out of random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents():
    """Return rows covering nulls in each column, empty and very long text, duplicates and an ID shared by two texts."""
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r", "en", None),
        (4, "One", "en", "b"),
        (5, "ÉCOLE\u00a0Straße \U0001f600 three", "fr", "b"),
        (6, make_text(6, 40_000), "en", "a"),
        (7, make_text(7, 60), "en", None),
        (7, make_text(7, 60), "en", None),
        (8, make_text(8, 50), "en", "c"),
        (8, make_text(9, 70), "en", "c"),
        (None, make_text(10, 30), "en", "c"),
        (None, None, None, None),
    ]


def documents(spark, rows):
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def create_documents_df(spark, texts):
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_colliding_columns(df):
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMNS})


def column(df, name):
    return df.toArrow()[name].to_pylist()


def assert_colliding_columns_preserved(df, replaced=()):
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    for name in set(COLLIDING_COLUMNS) - set(replaced):
        assert set(table[name].to_pylist()) == {f"own {name}"}
