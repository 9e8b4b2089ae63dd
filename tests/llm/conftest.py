import pytest

TEXT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a small documents table from (doc_id, text) pairs or (doc_id, text, lang, source) rows."""

    def build(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", r[3] if len(r) > 3 else "s1", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, TEXT_SCHEMA)

    return build
