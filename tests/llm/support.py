"""Helpers for generating synthetic text and document tables that cover edge cases."""

from random import Random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
_SYLLABLES = {
    "aa": "ta ti to mar ben wen dor".split(),
    "bb": "ku ku zu qua shi pyx uch".split(),
    "cc": "él lè vié fé ça gli oil".split(),
}
# Column names that operators use for output or intermediate results, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id key row digest serial score label draw length count fingerprint kept winner verdict "
    "held_out _salt _hash _pieces a.b"
).split()


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = Random(f"{seed} {language}")
    syllables = _SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows() -> list[tuple]:
    return [
        *(
            (n, generate_text(n, 60, language), language)
            for n, language in enumerate(["aa", "bb"] * 10)
        ),
        (20, None, None),
        (21, "", "aa"),
        (22, " \t\n", "bb"),
        (23, "12 34 !?", None),
        (24, generate_text("long", 60_000), "aa"),
        (25, generate_text(0, 60), None),
        (26, generate_text("twice", 50), "aa"),
        (26, generate_text("twice", 50), "aa"),
        (27, generate_text("one id", 40), "aa"),
        (27, generate_text("two texts", 40, "bb"), "bb"),
        (None, generate_text("no id", 30), "aa"),
        (None, generate_text(1, 60, "bb"), "bb"),
        (-(2**63), "Tamar\xa0BEN\x00 wendor \N{GRINNING FACE} ti\x0btoti", "aa"),
    ]


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows).repartition(2)
    )


def nulls_first(doc_id):
    return doc_id is not None, doc_id
