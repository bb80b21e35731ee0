"""Small document tables with odd rows, shared by the tests here."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Made up for the tests: empty, blank and null texts, signs, marks, other scripts, repeated rows.
TEXTS = [
    "",
    None,
    "   \n\t ",
    "One two  three.\nIt's DON'T 'sx ,'s",
    "áb İx ß q 12ab3 …»,«' 日本語 テスト ̈x ΟΔΟΣ",
    "<|endoftext|> is ordinary text here",
    "\n\nleading and trailing lines\n",
    "tabs\tand\x0bfeeds\r\nnext",
    "same row",
    "same row",
    "word " * 6000,
    "x" * 5000,
]


def documents(spark, texts=TEXTS, sources=("a",)):
    """The texts as documents 1, 2, ..., and one row that has only a text."""
    rows = [(i + 1, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], DOCUMENTS)
