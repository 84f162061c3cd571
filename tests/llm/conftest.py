import random

import pytest

from soclake.llm.staging import share_package

ENGLISH = "the of and to in is that for it with on by this are from river stone garden window letter morning winter bridge market story".split()
GERMAN = "der die das und ist nicht mit auf für von einem wurde straße fenster garten brücke winter morgen geschichte markt schule".split()


@pytest.fixture(scope="session", autouse=True)
def shared(spark):
    share_package(spark)


def prose(seed: int, n: int, words=ENGLISH) -> str:
    """Made-up text of n words."""
    r = random.Random(seed)
    return " ".join(r.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang): prose, copies, near copies, a long text, repeated rows, nulls and blanks."""
    rows = [(i, prose(i, 40 + i), "en") for i in range(20)] + [(100 + i, prose(i, 40 + i, GERMAN), "de") for i in range(20)]
    base = prose(500, 200).split()
    rows += [(200 + i, " ".join(base[:i * 9] + [f"edit{i}"] + base[i * 9 + 1:]), "en") for i in range(12)]
    rows += [(300, rows[3][1].upper(), "en"), (301, rows[3][1], None), (302, prose(9, 30_000), "en")]
    rows += [(310, None, "en"), (311, "", "en"), (312, " \n\t", None), (313, "…!?", None), (314, "word", "en"), (315, "two words", "en"), (316, "two words", "en")]
    return rows + [rows[5], rows[5]]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    """The odd rows, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1.5) for r in odd_rows], "doc_id long, text string, lang string, row string, score double").repartition(3)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
