"""Small test corpora for the text operators. All text is synthetic."""

from __future__ import annotations

import io
import random
import re
from contextlib import redirect_stdout

DOCUMENT_SCHEMA = "doc_id long, text string"

_SYLLABLES = {
    "north": "ka ri sto hel vin sk or und fja ll".split(),
    "south": "lu ma ció que ña do ri ta mé po".split(),
    "east": "ра но ви ст ко ль ше да ми зо".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "a a a a a a a",
    "It's 12,5%... WE'LL see\n\n\n  indented\ttab \r\nend  ",
    "İstanbul ÉCOLE Straße ΟΔΟΣ é ́x",
    "no break wide\u0085next line\x1c\x00nul",
    "漢字かな交じり文 😀👩‍👩‍👧 ٣٤٥",
    "same line\nsame line\n \n \nsame line\nother",
    "x" * 3000,
    "#*$%&|<> !!! ???",
]


def prose(seed: int, words: int = 120, language: str = "north") -> str:
    """Generate deterministic text from synthetic words, with several sentences per line."""
    rng = random.Random(seed)
    parts = []
    for position in range(1, words + 1):
        word = "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        parts += [word, " " if position % 9 else ". " if position % 36 else ".\n"]
    return "".join(parts[:-1]) + "."


def documents(spark, texts):
    """Build a document DataFrame from `texts`, with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(2)


def make_edge_case_rows(
    long_doc_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build edge-case, typical and long documents, with a duplicate row, duplicate ID and null IDs."""
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(8)), prose(99, long_doc_words)]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[14],
        (15, prose(50)),
        (None, prose(51)),
        (None, None),
        (-(2**63), "low"),
    ]


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def sort_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_with_column(df, column: str) -> int:
    """Count the shuffles in the plan of `df` whose input includes `column`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*[\[ ]{column}#", plan.getvalue()))


def broadcasts_column(plans, column: str) -> bool:
    """Return whether any of the formatted `plans` broadcasts `column`."""
    return any(
        re.search(rf"\) BroadcastExchange\nInput .*[\[ ]{column}#", plan)
        for plan in plans
    )


def runs_python(df) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(df)))
