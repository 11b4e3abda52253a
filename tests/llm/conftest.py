import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""

    def make(rows):
        full = [(*r, *(None, None)[len(r) - 2 :])[:4] if len(r) < 4 else r for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null and empty texts, a null id, repeated rows, a repeated id, one very long text,
    and extra columns named like those that operators make on the way."""
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \n\t ", "en", None),
        (None, "no id here but some words", "en", "a"),
        (4, "the same row twice in one table", "en", "a"),
        (4, "the same row twice in one table", "en", "a"),
        (5, "one id", "en", "b"),
        (5, "two texts", "en", "b"),
        (6, "long " * 50_000, "en", "a"),
        (7, "!!! ??? 123", None, "b"),
    ]
    docs = make_docs(rows)
    for name in ("id", "fp", "row", "words", "weight", "pass", "key", "shard", "size", "lines"):
        docs = docs.selectExpr("*", f"'x' as {name}")
    return docs
