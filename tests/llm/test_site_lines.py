from pyspark.sql import functions as F

from terrastat.llm.site_lines import drop_boilerplate
from tests.llm.samples import DOCUMENTS, TEXTS, documents


def test_lines_on_many_pages_of_a_site_are_dropped_there_only(spark):
    rows = [(i, f"menu\nown line {i}\n\n  menu ", "en", "a", None) for i in range(10)]
    rows += [(100 + i, f"menu {i}\nother line {i}", "en", "b", None) for i in range(20)]
    rows += [(200, "menu\nonly here", "en", "b", None), (300, "menu", "en", None, None)]
    rows += [(400 + i, "a copied page\nof two lines", "en", "b", None) for i in range(9)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("lines", F.lit("extra"))
    got = {r.doc_id: r for r in drop_boilerplate(docs, max_ratio=0.2, min_pages=5).collect()}
    assert len(got) == len(rows)
    assert got[3].text == "own line 3\n"
    assert got[3].dropped_lines == 2 and got[3].n_chars == 11 and got[3].lines == "extra"
    assert all(got[r[0]].text == r[1] for r in rows[10:])


def test_near_copies_of_a_page_keep_their_text(spark):
    page = [" ".join(f"word{k}x{i}" for i in range(10)) for k in range(24)]
    copies = ["\n".join([*page[:k], f"edited in copy {k}", *page[k + 1 :]]) for k in range(15)]
    texts = ["\n".join(page), *copies, *(f"menu\na page of its own, number {i}, with a line {i}" for i in range(60))]
    docs = spark.createDataFrame([(i, t, "en", "a", None) for i, t in enumerate(texts)], DOCUMENTS)
    got = {r.doc_id: r.text for r in drop_boilerplate(docs).collect()}
    assert [got[i] for i in range(16)] == texts[:16]
    assert all(got[i] == texts[i].removeprefix("menu\n") for i in range(16, len(texts)))


def test_odd_rows_stay(spark):
    got = drop_boilerplate(documents(spark)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted([(0, "no id"), *((i, t or "") for i, t in enumerate(TEXTS, 1))])
    assert drop_boilerplate(spark.createDataFrame([], DOCUMENTS)).count() == 0
