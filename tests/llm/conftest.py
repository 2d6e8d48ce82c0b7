"""Small made-up tables with odd rows for the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, fp string, words string, epoch int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéñ") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, null, empty, blank and very long texts."""
    rng = random.Random(5)
    long, passage = sentence(rng, 400), sentence(rng, 60)
    texts = {0: long, 1: long, 2: long.replace(" ", "  \t", 3), 3: long + " END", 4: None, 5: "", 6: " \n\t ", 7: "One",
             8: "a b c", 9: passage, 10: "x " + passage + " y", 11: passage.upper(), 12: "the same line\n" * 3000,
             13: "the same line\n" * 2000, 14: "<|im_end|> \\ <\\| 12 don't stop now  ok"}
    return texts | {k: sentence(rng, rng.randint(1, 120)) for k in range(15, 60)}


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, with nulls and columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", "x", "y", 9)
                                  for k, t in odd_texts.items()], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
