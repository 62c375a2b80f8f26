"""Small synthetic text corpora for tests."""

import random
import re

from tripmart.sources.inputs import create_dataframe

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

SYLLABLES = {
    "aa": "ka ti mo ru ne sa lo pi ha ye wu ko".split(),
    "bb": "sch erg und blitz kran ber ört ung zwe pfal".split(),
    "cc": "eau oi que ment é ville tre aux ier çon".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row rank node digest block size score weight rate seed copy coin target line count component".split()


def words(count: int, seed: int, lang: str = "aa") -> list[str]:
    """Generate seeded random words in a synthetic language."""
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed: int, lang: str = "aa") -> str:
    return " ".join(words(count, seed, lang))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace randomly chosen words with unique placeholder words."""
    tokens, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(tokens)), n_replacements):
        tokens[position] = f"x{seed}y{position}"
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_documents_df(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples. ``lang`` and ``source`` are optional."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or 0) for row in rows
    ]
    return create_dataframe(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


EDGE_CASE_ROWS = [
    (1, generate_text(40, 1), "aa", "web"),
    (1, generate_text(40, 1), "aa", "web"),
    (1, generate_text(30, 2, "bb"), "bb", "web"),
    (2, None, None, None),
    (3, "", "aa", "web"),
    (4, " \n\t\n", "aa", None),
    (5, "?! ... 12", None, "books"),
    (6, "one", "aa", "books"),
    (7, generate_text(60_000, 3), "aa", "books"),
    (8, "z" * 50_000, "bb", "web"),
    (9, "Ünï  çödé 😀\r\n日本語 <|endoftext|> it's  \0 done ", "cc", "web"),
    (None, generate_text(25, 4, "cc"), "cc", "web"),
    (-5, generate_text(25, 5, "cc"), "cc", ""),
]
