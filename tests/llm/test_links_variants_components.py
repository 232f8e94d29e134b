"""Linked documents, spelling variants and whitened vectors against direct versions. All texts and vectors are made up for the tests."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import setjoin, spelling, whitening, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def linked(texts: dict) -> set:
    """(key, size of the set, smallest linked key) by comparing all pairs."""
    bags = {}
    for key, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        bags[key] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    least = {key: key for key in texts}
    for _ in texts:
        before = dict(least)
        for a in texts:
            for b in texts:
                if bags[a] and bags[b] and 100 * len(bags[a] & bags[b]) >= 85 * len(bags[a] | bags[b]):
                    least[a] = min(least[a], least[b])
        if before == least:
            break
    return {(key, len(bags[key]), least[key]) for key in texts}


def edited(rng: random.Random, base: list[str], edits: int) -> str:
    out = list(base)
    for at in rng.sample(range(len(out)), edits):
        out[at] = f"new{rng.random()}"
    return " ".join(out)


@pytest.mark.parametrize("block", [8, 512])
def test_documents_link_as_in_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(setjoin, "BLOCK", block)
    rng, texts = random.Random(1), []
    shared = [f"licence{i}" for i in range(60)]
    for size in (1, 3, 4, 5, 40, 80, 200):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randint(0, min(3, size))) for _ in range(12)]
        texts += [" ".join(shared + base[:rng.randint(0, 12)]) for _ in range(8)]
    texts += ["", None, " \t\n", "A b C", "a B c", "a b", "\0 x", "\0  X", "é Ü é ü", "É Ü é ü", "same " * 50, "same " * 9]
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame([(k, t, "x", "x") for k, t in texts.items()], "doc_id long, text string, size string, same string")
    assert {tuple(r) for r in setjoin.find_links(docs.repartition(5)).collect()} == linked(texts)


def test_copies_that_are_mostly_unlike_each_other(spark):
    # Copies differ from the original in 4 places, so most are alike to it only.
    rng, base = random.Random(2), [f"w{i}" for i in range(203)]
    texts = {0: " ".join(base)} | {i: edited(rng, base, 4) for i in range(1, 400)}
    got = setjoin.find_links(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == linked(texts)


def test_what_occurs_once_in_each_part_of_a_corpus_is_known_as_common(spark, monkeypatch):
    members, index_lists = [], setjoin.index_lists
    monkeypatch.setattr(setjoin, "index_lists", lambda sets: members.append(index_lists(sets)) or members[0])
    rows = [(i, " ".join([f"w{i}x{k}" for k in range(20)] + [f"shared{k}" for k in range(10)])) for i in range(7)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 7), "doc_id long, text string")
    assert setjoin.find_links(docs).count() == 7
    assert members[0].isEmpty()  # rare shingles come first, so no two documents are compared


def test_only_texts_that_may_be_alike_are_fetched(spark, monkeypatch):
    # Each row of the grid shares one passage with each column, so all are in common lists, but no two are alike.
    passage = {(r, c): " ".join(f"w{r}x{c}x{k}" for k in range(40)) for r in range(6) for c in range(6)}
    texts = [" ".join(passage[r, c] for c in range(6)) for r in range(6)] + [" ".join(passage[r, c] for r in range(6)) for c in range(6)]
    copy = " ".join(f"v{k}" for k in range(100))
    texts = dict(enumerate([*texts, copy, copy + " end"]))
    fetched, keep = [], setjoin.keep
    monkeypatch.setattr(setjoin, "keep", lambda df, label: fetched.append(keep(df, label)) or fetched[-1])
    got = setjoin.find_links(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == linked(texts)
    assert {r.text for df in fetched if "text" in df.columns for r in df.collect()} == {copy, copy + " end"}


def test_links_of_repeated_rows_and_of_no_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e"), (None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (None, "x"), (None, None)]
    got = Counter(map(tuple, setjoin.find_links(spark.createDataFrame(rows, schema)).collect()))
    assert got == {(None, 2, 3): 2, (3, 2, 3): 2, (None, 1, None): 1, (None, 0, None): 1}
    assert setjoin.find_links(spark.createDataFrame([], schema)).count() == 0


def test_words_are_hashed_whole_across_steps(monkeypatch):
    texts = ["ab" * 40, "x " + "ab" * 40 + " y", "", "ab" * 40 + "c"]
    bounds = np.cumsum([0] + [len(t) for t in texts])
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    document, whole = words.words_of(data, bounds, setjoin.VALUES)
    assert document.tolist() == [0, 1, 1, 1, 3] and whole[0] == whole[2] != whole[4]
    monkeypatch.setattr(words, "STEP", 16)
    assert np.array_equal(words.words_of(data, bounds, setjoin.VALUES)[1], whole)


def variants(docs: list[tuple]) -> set:
    n = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            mark = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            at = mark % len(run)
            n[run[:at] + run[at + 1:] if mark % 97 == 0 else run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}

    def one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_variants_as_in_a_comparison_of_all_words(spark):
    rng = random.Random(3)
    letters = ["".join(rng.choice("abÀÿ×") for _ in range(rng.randint(4, 7))) for _ in range(150)]
    docs = [(i, " ".join(rng.choices(letters, k=60)).replace("b", rng.choice("bB"))) for i in range(60)]
    docs += [(None, "grouping grouping grouping"), (None, None), (7, ""), (8, "1 2 ß")] + [(9, "x" * 30_000 + " " + "x" * 29_999)] * 3
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, word string")
    assert {tuple(r) for r in spelling.group_variants(spelling.count_words(table)).collect()} == variants(docs)
    assert spelling.group_variants(spelling.count_words(table.limit(0))).count() == 0


def test_tables_of_words_are_not_sent_through_the_driver(spark, monkeypatch):
    plans, keep = [], spelling.keep

    def plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(spelling, "keep", lambda df, label: keep(plan(df), label))
    words = spark.createDataFrame([("little", 9), ("littl", 3), ("litle", 4), ("other", 5)], "word string, n long")
    assert plan(spelling.group_variants(words)).count() == 4
    assert sum("SortMergeJoin" in p for p in plans) >= 4 and not any("Broadcast" in p for p in plans)


def test_whitened_vectors_against_the_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((500, 12)) @ np.diag(np.arange(1, 13)) @ np.linalg.qr(rng.standard_normal((12, 12)))[0]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [None] * 12, "x"), (903, [float("inf")] * 12, "x")]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>, component string").repartition(4)
    x = np.floor(1024 * np.concatenate([vectors, vectors[:3]]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    got = whitening.whiten(table).toPandas()
    assert len(got) == 8 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    own = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (centred @ directions / np.sqrt(values))[:500]
    assert np.abs(own * np.sign((own * want).sum(axis=0)) - want).max() < 1e-9
    first = got[got["component"] == 1].drop_duplicates("vec_id").sort_values("vec_id")
    assert first["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1)[:500].tolist()
    assert np.allclose(got.groupby("component")["explained"].first(), values / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_repeated_deviations_are_all_found():
    for spread in ([5.0] * 4 + [1.0] * 26, [3.0, 3.0, 2.0] + [0.0] * 27, [1.0] * 30):
        matrix = np.diag(spread)
        values, directions = whitening.bidiagonalise(lambda w: (float(w @ matrix @ matrix @ w), matrix @ matrix @ w), 30, 8)
        assert np.allclose(values, spread[:8]) and np.allclose(directions.T @ directions, np.eye(8))


def test_vectors_without_deviation(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])], [(1, []), (None, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    short = whitening.whiten(spark.createDataFrame([(1, [1.0, 5.0]), (None, [1.0]), (3, [1.0, 0.0])], schema)).toPandas()
    assert set(short["component"]) == {1} and short["whitened"].abs().round(6).value_counts().to_dict() == {0.707107: 2, 1.414214: 1}


def test_distances_too_large_for_a_long_are_null(spark):
    rows = [(i, [1e13 * i]) for i in range(3)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert got.set_index("vec_id")["deviation"].isna().to_dict() == {0: True, 1: False, 2: True}
