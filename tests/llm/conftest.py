import pytest

WORDS = "alpha beta gamma delta ÉTÉ naïve 東京 omega x1 y2 z3 tok".split()


@pytest.fixture(scope="session")
def documents(spark):
    """A frame of documents from (doc_id, text) pairs, with columns whose
    names clash with those that the operators use inside."""

    def make(rows):
        full = [(i, t, "en", "src0", len(t or ""), i, "x", 7) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, id long, chunk string, part int")

    return make
