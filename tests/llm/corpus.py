"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi re tu san vel or ni pe dä ño the an is".split()
# Names that collide with output or temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "doc content key row label score size lot copies target fingerprint group first borders anchor "
    "spans token leaf shape numbers findings due features count _working0 _WORKING1 _salt a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_prose(seed: int, n_words: int = 120) -> str:
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(5, 14))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences += [" ".join(words).capitalize() + ".", rng.choice("  \n")]
        n_words -= sentence_length
    return "".join(sentences[:-1])


def make_junk_text(seed: int, n_words: int = 120) -> str:
    words = make_prose(seed, n_words).split()
    return [
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word + "#$%"[i % 3] * 3 for i, word in enumerate(words)),
        " ".join(words[:1] * len(words)),
    ][seed % 4]


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null/empty/blank/very long texts, null/negative ids, duplicate ids and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "one"),
        (9005, "Zwei WÖRTER"),
        (9006, "nul\x00byte 😀 no break line\r\nend\n"),
        (9007, make_prose(9007, 90_000)),
        (9008, "x" * 30_000),
        (None, make_prose(9009)),
        (None, None),
        (-3, make_prose(9010)),
        (9011, make_prose(9011)),
        (9011, make_prose(9011)),
        (9012, make_prose(9012)),
        (9012, make_prose(9013)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that operators must tolerate."""
    extra_columns = {name: lit("mine") for name in COLLIDING_COLUMNS} | {
        "tags": create_map(lit(1), lit(2))
    }
    return frame(spark, rows, schema).repartition(3).withColumns(extra_columns)


def assert_extra_columns_preserved(
    df: DataFrame, replaced_columns: Iterable[str] = ()
) -> None:
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    dtypes = dict(df.dtypes)
    assert all(
        dtypes[name] == "string"
        for name in set(COLLIDING_COLUMNS) - set(replaced_columns)
    )
    assert not [
        name
        for name in dtypes
        if name.startswith("_") and name not in COLLIDING_COLUMNS
    ]


def assert_no_python_udfs(*dfs: DataFrame) -> None:
    for df in dfs:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search("Python|Pandas|Arrow", plan)
