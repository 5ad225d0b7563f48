import pytest

# Made-up rows: nulls, empty and blank texts, repeated rows and a long text, with columns whose names operators use.
LONG = "the quick brown fox of the north ran to the river and back " * 400
ROWS = [
    (1, "the cat sat on the mat and looked at the dog in the garden of the house", "en", "a"),
    (2, "the cat sat on the mat and looked at the dog in the garden of the house", "en", "a"),
    (2, "the cat sat on the mat and looked at the dog in the garden of the house", "en", "a"),
    (3, None, None, None),
    (4, "", "en", "b"),
    (5, " \t\n\x0b ", None, "b"),
    (6, "12345 !!! 67890", "de", None),
    (7, LONG, "en", "b"),
    (None, "der Hund und die Katze", "de", "a"),
    (8, "naïve café 😀 x", "fr", "c"),
]


@pytest.fixture(scope="session")
def odd(spark):
    rows = [(i, t, la, s, len(t) if t is not None else None, "x", 7, "y") for i, t, la, s in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "document string, fingerprint int, words string").repartition(3)


@pytest.fixture(scope="session")
def empty(odd):
    return odd.where("false")
