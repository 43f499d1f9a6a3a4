"""Small test corpora. All languages, words and insults are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablelearn.llm.tables import SCHEMAS
from tablelearn.sources.tables import create_small_df

SYLLABLES = {
    "aa": "ka ki ko ta ti to ma mi mo na ni no".split(),
    "bb": "sch ber ung ver ein lich ach heit öl für".split(),
    "cc": "бо ра ве ли ст но пре ду жи".split(),
}
FUNCTION_WORDS = {
    "aa": ["wa", "ga", "de"],
    "bb": ["und", "der", "zu"],
    "cc": ["и", "на", "по"],
}
INSULTS = ["grobnik", "snarfle", "plonkard"]

# Column names that could collide with an operator's output or intermediate columns.
CLASHING_COLUMNS = "id word score kept rank count label fingerprint offset copies part n row a.b".split()


def generate_text(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(3, 4)))

    words = [generate_word() for _ in range(n_words)]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def generate_toxic_text(seed: int, lang: str = "aa") -> str:
    first, second = random.Random(seed).sample(INSULTS, 2)
    return f"{generate_text(seed, 60, lang)} {first}, {second.upper()}! {generate_text(seed + 10**6, 60, lang)}"


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " Two\tWORDS\n",
    "123 456 #$% <|endoftext|> <b>",
    "a a a a a a",
    "no\xa0break\u2003space \x1c \x85 É é 😀 漢字\x00",
    "same line\n\nsame line\n \n \nsame line\r\nother",
    generate_text(1),
    generate_text(1),
    generate_text(2, 30_000),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the `documents` schema from (doc_id, text, lang) rows."""
    full_rows = [
        (*row, "web" if row[2] else None, row[1] and len(row[1]) or None)
        for row in rows
    ]
    return create_small_df(spark, full_rows, SCHEMAS["documents"])


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, plus a duplicate row and a row with a null ID."""
    rows = [
        (i - 3, text, "aa" if i % 2 else None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        (2**62, generate_text(3), "aa"),
        (2**62, generate_text(3), "aa"),
        (None, generate_text(4), "aa"),
    ]


def make_clean_rows(per_language: int = 30) -> list[tuple]:
    langs = list(SYLLABLES) * per_language
    return [
        (100 + i, generate_text(100 + i, lang=lang), lang)
        for i, lang in enumerate(langs)
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
