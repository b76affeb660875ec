"""Documents made up for the tests, odd ones included."""

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, copy string, n string"


def documents(spark, texts, sources=None):
    """A documents table with extra columns whose names operators might use themselves."""
    sources = sources or [f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or ""), "x", "y", "z") for i, (t, s) in enumerate(zip(texts, sources))], COLUMNS)


ODD = ["", None, " \t\n", "one", "one", "Ünï çödé 漢字 text", "one  ", "a b", "word " * 40_000, "x" * 50_000, "a b"]


def with_odd_rows(docs):
    """The table with some rows twice and a row without any value."""
    empty = docs.sparkSession.createDataFrame([tuple([None] * len(docs.columns))], docs.schema)
    return docs.unionByName(docs.where("doc_id in (0, 3, 7)")).unionByName(empty)
