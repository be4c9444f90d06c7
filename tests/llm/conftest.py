import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, or from (doc_id, text); with columns whose names clash."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(d, t, "xx", None, len(t or ""), "k", "r") for d, t in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: none, blank, one word, odd spaces and signs, long, repeated and near copies."""
    prose = " ".join(f"word{i * 7919 % 1000}" for i in range(400))
    lines = "\n".join(f"this is the made-up line number {i}" for i in range(30))
    return [None, "", " \n\t ", "one", "a\x00b\x0bc\r\né漢\U0001f642", prose, prose, prose.replace("word7 ", "other "), prose.upper(),
            lines, lines + "\nlast", "x " * 3000, "9" * 5000, lines.replace("the", "a"), prose + "\n" + lines, prose]
