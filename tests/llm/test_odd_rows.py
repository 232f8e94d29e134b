"""Every operator on tables with nulls, repeated rows, very long texts and columns named like its own, and on empty tables."""

from __future__ import annotations

import os

import pytest

from tidemark.llm import bpe, exact, language, mixing, neardup, nearest, quality, secrets, sitetree, warc

LONG = "word " * 60_000 + "x" * 70_000
TEXTS = ["", None, ".", "one", LONG, LONG, "Ab cd ef gh ij kl", "aB cd ef gh ij kl", "é漢字 \0 ퟿", " \n\t "]
EXTRA = ["mark", "row", "_key", "_mark", "copies", "kept", "score", "ids", "spans", "same", "size", "n", "site", "low"]


def rows_of(spark, texts):
    rows = [(None if i == 3 else i, text, None if i == 5 else f"s{i % 2}", "en", *EXTRA) for i, text in enumerate(texts)]
    rows += rows[-3:-2]  # one row twice
    return spark.createDataFrame(rows if texts else [], "doc_id long, text string, source string, lang string, "
                                 + ", ".join(f"`{name}` string" for name in EXTRA))


def vocabulary():
    return bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ONE_ROW_EACH = {
    "secrets": secrets.find_secrets,
    "tokens": lambda docs: bpe.decode(bpe.encode(docs, vocabulary()), vocabulary()),
    "exact copies": exact.find_copies,
    "near copies": neardup.find_near_copies,
    "no quality network": lambda docs: quality.score(docs, None),
    "quality": lambda docs: quality.score(docs, quality.fit(["good text", "##"], [1, 0], epochs=1)),
    "language": lambda docs: language.identify(docs, language.train(docs)),
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_each(spark, name):
    docs = rows_of(spark, TEXTS)
    got = ONE_ROW_EACH[name](docs)
    assert sorted(str(r.doc_id) for r in got.select("doc_id").collect()) == sorted(str(r.doc_id) for r in docs.select("doc_id").collect())
    assert ONE_ROW_EACH[name](rows_of(spark, [])).count() == 0


@pytest.mark.parametrize("drop", [exact.drop_copies, neardup.drop_near_copies])
def test_dropping_copies_keeps_columns_and_one_of_each(spark, drop):
    docs = rows_of(spark, TEXTS)
    kept = drop(docs)
    assert kept.schema.names == docs.schema.names
    texts = [(r.text or "").lower() for r in kept.select("text").collect()]
    filled = [text for text in texts if any(map(str.isalnum, text))]
    assert len(filled) == len(set(filled)) and set(filled) == {t.lower() for t in TEXTS if t and any(map(str.isalnum, t))}
    assert drop(rows_of(spark, [])).count() == 0


@pytest.mark.parametrize("drop", [exact.drop_copies, neardup.drop_near_copies])
def test_repeated_texts_under_one_key_all_stay_once(spark, drop):
    texts = ["one two three four five six", "seven eight nine ten eleven twelve", "red green blue white black grey", "north south east west up down"]
    rows = [(key, text) for key, text in zip((None, None, 7, 7), texts) for _ in range(2)]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted({(str(key), text) for key, text in rows})


def test_mix_of_odd_rows(spark):
    docs = rows_of(spark, TEXTS)
    taken = mixing.mix(docs).collect()
    assert sum(r.rows for r in taken) == docs.count() and all(0 <= r.copies <= 2 for r in taken)
    repeated = mixing.repeat_rows(docs)
    assert repeated.schema.names == docs.schema.names
    assert repeated.count() == sum(r.copies * r.rows for r in taken)
    assert mixing.mix(rows_of(spark, [])).count() == 0


@pytest.mark.parametrize("operator", [warc.archive_pages, sitetree.extract])
def test_odd_pages(spark, operator):
    rows = [(1, None, None, "x"), (None, "http://[bad", "", "x"), (2, "http://a.b/\r\nc d", "<", "x"), (2, "http://a.b/\r\nc d", "<", "x"),
            (3, "//", "<p" + " a='" * 5000, "x"), (4, "é", "<b>" * 3000 + "t", "x")]
    schema = "page_id long, url string, html string, site string"
    assert sorted(str(r.page_id) for r in operator(spark.createDataFrame(rows, schema)).collect()) == sorted(str(r[0]) for r in rows)
    assert operator(spark.createDataFrame([], schema)).count() == 0


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [float("nan"), 1.0]), (3, None), (4, [None, 1.0]), (5, []), (6, [float("inf")]), (7, [1.0]), (None, [1.0]), (7, [1.0])]
    table = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest.top_products(table, table.where("vec_id = 1")).collect()]
    assert sorted(got) == [(1, 1, 7, 4096), (1, 2, 7, 4096), (1, 3, 5, 0)]
    assert nearest.top_products(table.limit(0), table.limit(0)).count() == 0
