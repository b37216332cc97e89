"""Small documents for the text operators, odd rows included."""

from __future__ import annotations

import random

import pytest

WORDS = {"en": "the of and house water under light stone river after bridge morning",
         "de": "der und das nicht wasser unter licht stein fluss nach bruecke morgen",
         "fr": "les des une maison eau sous lumiere pierre riviere apres pont matin"}
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, score string, fingerprint int"


def prose(lang: str, n: int, seed: int) -> str:
    """Made-up text of ``n`` words."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source),
    with extra columns whose names the operators also use."""
    def build(rows):
        full = [(i, t, "en", s[0] if s else "a", None, 1, "x", 2) for i, t, *s in rows]
        return spark.createDataFrame(full, DOCS)
    return build


ODD = [(1, None), (2, ""), (3, "   \n\t"), (4, "one"), (5, "one"), (6, "a b\nc d\ne f"), (7, "word " * 30_000),
       (8, "ÄÖ ß 😀 x"), (9, None), (9, None), (None, "one")]
