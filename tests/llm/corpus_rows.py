"""Made-up corpus rows for the tests, odd ones included."""

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri", "sa") for b in ("ba", "de", "fo", "gu", "hi", "jor", "kul")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def changed(text: str, every: int) -> str:
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    base = prose(1, 120)
    shared = prose(2, 70)
    return [
        base, base, changed(base, 60), changed(base, 9), base.upper(), None, "", " \t\n ", "one", "one", "two words",
        prose(3, 90) + " " + shared + " " + prose(4, 90), prose(5, 40) + " " + shared + prose(6, 50),
        "x" * 5000, "x" * 300, "naïve 東京 " * 40, "naïve 東京 " * 40, *[changed(prose(7, 200), k) for k in range(40, 60)],
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    # Extra columns with names that the operations use themselves.
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, component_id int, key string").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
