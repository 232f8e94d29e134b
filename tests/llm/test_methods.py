"""Operators against brute force, exact round trips, other libraries and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidemark.llm import bpe, exact, language, mixing, neardup, nearest, quality, secrets, sitetree, warc


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sentences(seed, n, words=400):
    rng = random.Random(seed)
    known = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words)]
    return [" ".join(rng.choice(known) for _ in range(60)) for _ in range(n)]


def test_tokens_equal_those_of_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = ["".join(rng.choice(" aab'stre<|endoftext|>\n\t12é漢²") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["<|endoftext|>x", "", "a" * 5000, "".join(rng.choice("abcdefgh") for _ in range(9000))]
    texts += [before + c * n + after for c in "=-x" for n in (513, 600, 601, 5000) for before in ("", " ", "a ", " y") for after in ("", "y", ".")]
    ids, bounds = bpe.Encoder(vocabulary).encode(texts)
    for i, want in enumerate(other.encode_batch(texts, add_special_tokens=False)):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == want.ids, texts[i]


def test_tokens_decode_to_the_text(spark, vocabulary):
    texts = [*sentences(2, 5), "é漢字<|endoftext|>\n", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.decoded for r in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()} == dict(enumerate(texts))


def test_block_names_compare_whole_texts(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("abAB") for _ in range(rng.randint(0, 5))) * rng.randint(1, 4) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = exact.find_copies(docs, block=2).collect()
    last = {text.lower(): i for i, text in enumerate(texts)}
    for r in got:
        own = texts[r.doc_id].lower()
        assert (r.keep_id, r.kept, r.group_size) == (last[own], last[own] == r.doc_id, sum(t.lower() == own for t in texts))


def test_near_copies_against_brute_force(spark):
    rng, texts = random.Random(4), []
    for base in sentences(4, 40, 3000):
        words = base.split()
        for edits in (0, 0, 1, 2, 30):
            texts.append(" ".join("new" + str(rng.random())[2:] if i in rng.sample(range(60), edits) else w for i, w in enumerate(words)))
    bags = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.keep_id for r in neardup.find_near_copies(docs).collect()}
    for a in range(len(texts)):
        for b in range(a):
            alike = len(bags[a] & bags[b]) / len(bags[a] | bags[b])
            if alike >= 0.85:
                assert kept[a] == kept[b]
            elif a // 5 != b // 5:
                assert kept[a] != kept[b]


@pytest.mark.parametrize("block", [20, 256])
def test_copies_that_are_only_like_their_original_are_one_group(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    rng, original = random.Random(11), [f"w{i}" for i in range(304)]
    texts = [" ".join(original)]
    for i in range(2000):
        edited = {rng.randrange(5) + 60 * k + 30 + rng.randrange(25) for k in range(5)}
        texts.append(" ".join(f"new{i}x{k}" if k in edited else word for k, word in enumerate(original)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = neardup.find_near_copies(docs).groupBy("keep_id").count().collect()
    assert max(r["count"] for r in groups) >= 0.98 * len(texts)


def test_common_shingles_are_counted_in_all_documents(spark):
    texts = [f"{t} one two three four five" if i % 8 == 0 else f"{t} six seven eight nine ten" if i % 40 == 1 else t
             for i, t in enumerate(sentences(9, 400))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    rarity = neardup.weigh_shingles(docs, "text")
    for text, n in (("one two three four five", 50), ("six seven eight nine ten", 10), (" ".join(texts[2].split()[:5]), 1)):
        _, shingle, _ = neardup.shingles_of(pa.array([text]))
        level = round(8 * np.log2(n)) / 8  # counts are kept to an eighth of a power of two
        assert abs(rarity.of(shingle)[0] - (1 - level / np.log2(400 ** 3))) < 1e-6


def test_corpus_keeps_texts_that_share_only_what_others_have_too(spark):
    # Ten of 400 texts share 96 shingles and have 11 of their own: 0.81 alike if all weigh the same, 0.79 by their rarity.
    notice = " ".join(f"notice{k}" for k in range(100))
    texts = [" ".join([notice, *(f"own{i}x{k}" for k in range(11))]) if i % 40 == 0 else t for i, t in enumerate(sentences(12, 400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert corpus_pipeline.drop_near_copies(spark, docs, "").count() == 400


def test_draws_agree_as_often_as_bags_are_alike(monkeypatch):
    monkeypatch.setattr(neardup, "DRAWS", 1)
    monkeypatch.setattr(neardup, "BANDS", 60)
    rng = np.random.default_rng(5)
    shared, hits, expected = rng.integers(0, 1 << neardup.BITS, 300).astype(np.uint64), 0, 0
    for _ in range(20):
        bag = np.sort(rng.choice(shared, 200, replace=False))
        weights = np.where(rng.random((2, 200)) < 0.3, rng.uniform(0.3, 3, (2, 200)), 1.0)
        one, two = (neardup.sketch(np.zeros(200, np.int64), bag, w) for w in weights)
        hits += (one == two).mean() / 20
        expected += np.minimum(*weights).sum() / np.maximum(*weights).sum() / 20
    assert abs(hits - expected) < 0.05


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice("aaaaaabbbcd")) for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes = {s: sum(len(t.split()) for _, t, o in rows if o == s) for s in "abcd"}
    weights, targets, left = dict(zip("abcd", (3, 1, 2, 3))), {}, 1.5 * sum(sizes.values())
    while True:  # share, stop at the limit, share the rest again
        unit = left / sum(w for s, w in weights.items() if s not in targets)
        over = [s for s in weights if s not in targets and weights[s] * unit > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            targets[s] = 2 * sizes[s]
            left -= targets[s]
    targets |= {s: w * unit for s, w in weights.items() if s not in targets}
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert own[0].target == pytest.approx(targets[s])
        assert abs(sum(r.copies * r["size"] for r in own) - targets[s]) <= 40
    assert {r.doc_id: r.copies for r in got} == {r.doc_id: r.copies for r in mixing.mix(
        spark.createDataFrame(rows[::-1], "doc_id long, text string, source string").repartition(3)).collect()}


def test_mix_takes_its_share_of_repeated_rows(spark):
    rows = [(1, "a b c", "s", str(i % 3)) for i in range(101)] + [(2, "d e", "s", "x"), (None, "f", None, "x"), (None, "f", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, note string")
    got = mixing.mix(docs).collect()
    assert sum(r.rows for r in got) == len(rows) and all(r.copies <= 2 for r in got)
    own = [r for r in got if r.source == "s"]
    assert abs(sum(r.copies * r.rows * r["size"] for r in own) - own[0].target) <= 3
    mixed = [tuple(r) for r in mixing.repeat_rows(docs).collect()]
    assert len(mixed) == sum(r.copies * r.rows for r in got) and {n for d, _, _, n in mixed if d == 1} == {"0", "1", "2"}
    assert all(mixed.count(row) <= 2 * rows.count(row) for row in set(mixed))


def test_spans_and_linked_parts():
    text = 'user: bob\nPASSWORD = "abcdefgh1"; token=short\n' + "0f" * 16 + " AKIAABCDEFGHIJKL https://a.b/c\n\nuser: eve"
    certain = secrets.certain_spans(text)
    assert sorted(text[a:b] for a, _, b in certain) == sorted(['PASSWORD = "abcdefgh1', "0f" * 16, "AKIAABCDEFGHIJKL"])
    weak, credentials = secrets.link_parts(text, certain, 400)
    assert [text[a:b] for a, _, b in weak] == ["user: bob", "https://a.b/c"] and len(credentials) == 2
    assert secrets.link_parts("user: eve https://a.b/c", [], 400) == ([], [])
    assert secrets.link_parts('user: bob' + " " * 500 + 'x', [], 400) == ([], [])


def test_every_endpoint_beside_a_secret_is_found():
    text = "user: bob " + "aB3" * 9 + " https://a.b/c https://d.e/f https://g.h/i\n\nhttps://j.k/l"  # made up for the test
    weak, credentials = secrets.link_parts(text, secrets.certain_spans(text), 400)
    assert [text[a:b] for a, _, b in weak] == ["user: bob", "aB3" * 9, "https://a.b/c", "https://d.e/f", "https://g.h/i"]
    (*_, (low, high)), = credentials
    assert all(low <= a and b <= high for a, _, b in weak)


def test_very_long_words_take_linear_time():
    text = "user: bob " + "漢." * 500_000 + "a" * 1_000_000 + " https://a.b/c " + "aB3" * 9
    weak, _ = secrets.link_parts(text, secrets.certain_spans(text), len(text))
    assert [text[a:b] for a, _, b in weak] == ["user: bob", "https://a.b/c", "aB3" * 9]


def test_archives_read_back_in_order(spark):
    pages = [(i, f"http://{'ba'[i % 2]}.example.com/{i % 5}", "same" if i % 3 == 0 else f"<p>{i}\r\n\r\n</p>") for i in range(60)]
    got = warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)).collect()
    assert [(r.url_key, r.page_id) for r in got] == sorted((warc.url_key(u), i) for i, u, _ in pages)
    assert {(r.page_id, r.record_type, r.refers_to) for r in got if r.page_id % 3 == 0} == (
        {(0, "response", None)} | {(i, "revisit", 0) for i in range(3, 60, 3)})
    first = got[0]
    with open(first.archive.removeprefix("file://"), "rb") as file:
        file.seek(first.offset)
        assert gzip.GzipFile(fileobj=file).read(8) == b"WARC/1.1"


@pytest.mark.parametrize("sizes", [[], [0], [5], [3, 0, 7, 1], [1] * 9])
def test_loser_tree_merges(sizes):
    rng = random.Random(7)
    runs = [sorted(({"url_key": str(rng.randint(0, 5)), "captured": "", "page_id": rng.randint(0, 9)} for _ in range(n)), key=warc.order)
            for n in sizes]
    assert list(map(warc.order, warc.merge_runs(runs))) == sorted(warc.order(c) for run in runs for c in run)


def test_site_tree_removes_what_repeats(spark):
    words = sentences(8, 20)
    page = lambda i: (f"<title>t</title><div class=top>Welcome to this site</div><div class=text><p>{words[i]}&amp;<br>x<p>{words[-i]}</div>"
                      "<div class='side bar'><b>Always the same</b></div><footer>f</footer><script>'<p>'</script>")
    rows = [(i, "http://a.example.com/", page(i)) for i in range(1, 12)]
    got = sitetree.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"{words[i]}& x\n{words[-i]}" for i in range(1, 12)}


def test_site_tree_needs_no_names(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(str(rng.random()) for _ in range(n))
    rows, want = [], {}
    for i in range(30):
        title, blocks = words(3), [words(9) for _ in range(rng.randint(1, 5))]
        menu = "".join(f"<li><a href='/'>{words(1)}</a></li>" for _ in range(rng.randint(2, 6)))
        rows.append((i, "http://a.example/", f"<nav><ul>{menu}</ul></nav><div>{words(5)}</div><h1>{title}</h1><article>"
                     + "".join(f"<p>{b}</p>" for b in blocks) + f"<div>{words(4)}</div></article><footer>&copy; {words(2)}</footer>"))
        want[i] = [title, *blocks]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for r in sitetree.extract(pages, named=False).collect():
        assert r.text.split("\n")[:-1] == want[r.page_id]


def test_many_captures_of_one_page_are_no_template(spark):
    words = sentences(12, 4)
    page = lambda i: f"<body><article><p>{words[i]}</p><ul><li>{words[i][:20]}</ul></article>"
    rows = [(i, "http://a.example.com/", page(max(0, i - 20))) for i in range(24)]
    got = sitetree.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"{words[max(0, i - 20)]}\n{words[max(0, i - 20)][:20].strip()}" for i in range(24)}


def test_named_branches_go_and_articles_stay():
    page = ('<body class="has-sidebar"><header><h1>Site</h1></header><div id=nav-wrap><article class=post><header><h1>Title</h1></header>'
            "<p>a\n b<p>c <b>d</b><div class=share>no</div></article></div><div class=comments>hi</div><form>f</form><!-- <p>x -->")
    assert sitetree.main_text(page, set()) == "Title\na b\nc d"


def test_quality_on_unseen_texts():
    texts = sentences(9, 400)
    noisy = [re.sub(" ", "### ", t) if i % 2 else " ".join([t.split()[0]] * 60) for i, t in enumerate(texts[200:])]
    rows = [(t, 1) for t in texts[:200]] + [(t, 0) for t in noisy]
    random.Random(9).shuffle(rows)
    net = quality.fit([t for t, _ in rows[:300]], [y for _, y in rows[:300]])
    scores = quality.predict(net, pa.array([t for t, _ in rows[300:]]))
    assert ((scores >= 0.5) == np.array([y for _, y in rows[300:]])).mean() >= 0.95


@pytest.mark.parametrize("count", [1, 2, 4, 7])
def test_language_of_unseen_texts(count):
    rows = [(t, f"l{k}") for k in range(count) for t in sentences(20 + k, 40)]
    model = language.fit([t for t, _ in rows[::2]], [y for _, y in rows[::2]])
    best, score, _ = language.predict(model, pa.array([t for t, _ in rows[1::2]]))
    assert np.mean([model.languages[b] == y for b, (_, y) in zip(best, rows[1::2])]) >= 0.95 and ((score >= 0) & (score <= 1)).all()


def test_nearest_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TREE", 300)
    monkeypatch.setattr(nearest, "QUERIES", 20)
    vectors = np.random.default_rng(10).integers(-3, 4, (900, 6))
    vectors[100:160] = vectors[100]  # many ties
    table = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    got = nearest.top_products(table, table.where("vec_id % 20 = 0"), k=7).collect()
    want = []
    for i in range(0, 900, 20):
        scores = vectors @ vectors[i]
        order = [int(j) for j in np.lexsort((np.arange(900), -scores)) if j != i][:7]
        want += [(i, rank + 1, j, int(scores[j])) for rank, j in enumerate(order)]
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == want


def test_a_page_is_compared_with_all_its_visitors_at_once():
    class Counted(np.ndarray):
        products = 0

        def __array_ufunc__(self, ufunc, method, *inputs, **options):
            Counted.products += ufunc is np.matmul
            return getattr(ufunc, method)(*map(np.asarray, inputs), **options)

    rng = np.random.default_rng(11)
    vectors, ids = rng.integers(-9, 10, (700, 5)).astype(float), rng.integers(0, 600, 700)  # some ids come repeatedly
    queries, query_ids = np.concatenate([vectors[:200], np.zeros((2, 5))]), np.concatenate([ids[:200], [1, 2]])
    tree = nearest.build_tree(ids, vectors, page=32)
    got = nearest.search(tree._replace(vectors=tree.vectors.view(Counted)), query_ids, queries, 6)
    want = []
    for place, (query_id, query) in enumerate(zip(query_ids, queries)):
        want += [(place, i, -score) for score, i in sorted((-(v @ query), i) for i, v in zip(ids, vectors) if i != query_id)[:6]]
    assert list(zip(*got)) == want
    assert 0 < Counted.products <= 2 * len(tree.routes)


def test_products_of_large_numbers_and_repeated_queries(spark):
    rng = random.Random(12)
    vectors = [[float(rng.randrange(-1 << 30, 1 << 30)) for _ in range(3)] for _ in range(60)]
    vectors += [[x + (i == 0) for i, x in enumerate(v)] for v in vectors[:20]]  # scores that differ in their last digits
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    asked = table.where("vec_id < 5")
    got = [tuple(r) for r in nearest.top_products(table, asked.unionByName(asked), k=6).collect()]
    want = []
    for q in range(5):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:6]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(got) == want


def test_null_characters_do_not_split_blocks():
    assert sitetree.main_text("<p>one\0two</p><p>three</p>", set()) == "one\0two\nthree"


def test_every_language_is_learned(spark):
    rows = [(f"{chr(0x4E00 + i)}{chr(0x4E00 + i)} {k}", f"l{i}") for i in range(450) for k in range(2)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), per_language=2)
    assert len(model.languages) == 450
