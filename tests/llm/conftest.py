import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; its columns are those of a corpus table."""
    def build(texts, ids=None, source="a", lang="en"):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build
