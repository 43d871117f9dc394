import random

import pytest

WORDS = "ab cd ef Gh é ij. | kl mn op qr st uv wx yz ñandú zz".split()
SCHEMA = "doc_id long, text string, source string, key string, row string, fp string, score string, rank string"


def made_up_text(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: nulls, copies, near copies, repeated rows and ids, one very long text."""
    rng = random.Random(3)
    texts = [made_up_text(rng, rng.choice([0, 1, 3, 12, 13, 14, 40, 90])) for _ in range(60)]
    texts += [t.replace("kl", "KL", 1) + " end" for t in texts[:20]] + [t.replace(" ", "\n") for t in texts[20:30]]
    texts += [texts[5]] * 25 + [None, None, "", " ", " ", made_up_text(rng, 20_000)]
    rows = [(i * 3 % 400, t, None if i % 11 == 0 else f"s{i % 4 // 2}") for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (rows[7][0], "another text under the same id", "s0"), (None, texts[9], "s1")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows as a table with extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(*r, "k", "r", "f", "s", "x") for r in odd_rows], SCHEMA)
