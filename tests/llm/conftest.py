import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, size STRING"
LONG = " ".join(f"word{i % 997}" for i in range(20_000))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null and empty texts, a null id, a repeated row, a very long text, an extra column."""
    rows = [(1, None, "en", "a", "x"), (2, "", None, "a", "x"), (3, " \t\n", "en", None, "x"), (4, "...", "de", "b", "x"),
            (5, "one two", "en", "b", "x"), (5, "one two", "en", "b", "x"), (None, "one two three four", None, "b", "x"),
            (6, LONG, "en", "a", "x"), (7, LONG + " more", "en", "a", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
