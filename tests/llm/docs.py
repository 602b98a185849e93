"""Small document tables for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, fp string"


def table(spark, texts, sources=None, ids=None):
    """Documents with the given texts, plus columns whose names the operators
    use themselves."""
    ids = range(len(texts)) if ids is None else ids
    sources = ["a"] * len(texts) if sources is None else sources
    rows = [(i, t, "en", s, None, -1, "x") for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)
