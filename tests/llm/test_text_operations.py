"""Operations on texts against brute force, exact round trips and held-out rows. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from audiencekit.llm import components, encoding, forest, grammar, overlap, packing, personal, pieces, quality, topk, urltree, vectors

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = [
    None, "", " ", "a", "a  b\n\n c \n d   ", "x <|endoftext|> y", "it's fine , ok　b é ź 😀", "İ ǅ ñ ,.", "aaaa " * 3000, "x" * 5000,
    "one two three four five", "one two three four five",
]
DOCS = "doc_id long, text string, part string, ids string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "p", "q") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None, None), (1, "", "p", "q")]
    return spark.createDataFrame(rows, DOCS)


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces_hold_every_token_once(spark, odd_docs):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    rows = packing.pack(odd_docs, path, length=64).collect()
    tokenizer = Tokenizer.from_file(path)
    places = sorted((r["sequence_id"] * 64 + r["offset"], len(r["ids"]) // 4) for r in rows)
    assert [p for p, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
    for i, text in enumerate(ODD_TEXTS):
        if i == 1:
            continue  # its id is used twice
        own = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == i)
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == want
    assert packing.pack(odd_docs.limit(0), path).count() == 0


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    grammar.write_token_files(odd_docs.where("doc_id is not null"), f"{tmp_path}/ids", path, block_tokens=100)
    rows = grammar.read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    assert [r["doc_id"] for r in rows] == sorted([*range(len(ODD_TEXTS)), 1])
    for r in rows:
        want = [*tokenizer.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (start, len(want), _crc(want))
        start += len(want)


def test_grammar_decodes_any_range():
    ids = np.random.default_rng(1).zipf(1.5, 20_000).clip(0, 300).astype(np.uint32)
    packed = grammar.compress(ids, least=8)
    assert len(packed.symbols) < len(ids) / 1.5
    for a, b in [(0, 20_000), (5, 6), (1234, 5678), (19_999, 30_000), (7, 7)]:
        assert (packed.decode(a, b) == ids[a:b]).all()


def test_pieces_equal_the_library(odd_docs):
    from sentencepiece import SentencePieceProcessor

    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=path)
    for r in pieces.encode_pieces(odd_docs.where("doc_id is not null"), path).collect():
        want = model.encode(ODD_TEXTS[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == want and r["decoded"] == model.decode(want)


def _shingles(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(60)}" for _ in range(n)] for n in (40, 90, 90, 200)]
    texts = [None, "", " \n", "two words", "TWO words", "a b c d", "a b c d"]
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(1000)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, size long")
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:  # spread the least id until nothing changes
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = sorted(tuple(r) for r in overlap.similar_documents(docs).collect())
    assert got == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))]


@pytest.mark.parametrize("per_task", [1_000_000, 7])
def test_components_of_chains(spark, per_task):
    name = lambda i: i.to_bytes(2, "big")
    links = [(name(i), name(i + 3)) for i in range(60)] + [(name(100), name(90)), (name(100), name(100))]
    found = components.components(spark.createDataFrame(links, "a binary, b binary").repartition(8), per_task).collect()
    got = {int.from_bytes(r["node"], "big"): int.from_bytes(r["root"], "big") for r in found}
    assert got == {i: i % 3 for i in range(63)} | {90: 90, 100: 90}


def test_vector_searches(spark):
    rng = np.random.default_rng(5)
    data = [rng.normal(size=8).tolist() for _ in range(300)] + [[1.0] * 8] * 60
    rows = [(i, v) for i, v in enumerate(data)] + [(7, data[7]), (900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8)]
    usable = vectors.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = usable.selectExpr("vec_id", "transform(vector, x -> floor(x * 1024)) as vector")
    table, ids = np.array(data), np.arange(len(data))
    found = 0
    for frame, k, matrix, search in (
        (whole, 10, np.floor(table * 1024), topk.top_products), (usable, 20, table, forest.near_neighbours),
    ):
        got = {}
        for r in search(frame, frame.where("vec_id % 50 = 0"), k).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert sorted(got) == list(range(0, 360, 50))
        for q, near in got.items():
            scores = matrix @ matrix[q]
            want = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
            if search is topk.top_products:
                assert near == want
            else:
                found += len(set(near) & set(want)) / k / len(got)
        assert search(frame.limit(0), frame.limit(0), k).count() == 0
    assert found >= 0.9


def test_near_vectors_of_a_small_table(spark):
    vectors = np.random.default_rng(8).normal(size=(15, 8)).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in forest.near_neighbours(rows, rows, 20).collect()}
    assert found == {(a, b) for a in range(15) for b in range(15) if a != b}


def test_base_spans_equal_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(2)
    for _ in range(3000):
        text, want = "".join(rng.choice("a@.1 2+-(3%") for _ in range(60)), []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(int(c) * (1 + i % 2) // 10 + int(c) * (1 + i % 2) % 10 for i, c in enumerate(digits[::-1]))
                fits = {
                    "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15,
                }
                want += [(kind, *m.span())] * fits[kind]
        assert personal.base_spans(text) == sorted(want, key=lambda s: (s[1], personal.KINDS.index(s[0])))


def test_added_numbers_and_masking(spark):
    text = "call (415) 555-0199, card 4785380592391138 since 2025-01-02 10:11:12, to a@b.org"
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "y")], "doc_id long, text string, other string")
    masked = {r["doc_id"]: r["text"] for r in personal.mask_personal_data(rows).collect()}
    assert masked == {1: "call <phone>, card <card> since 2025-01-02 10:11:12, to <email>", 2: None}


def test_numbers_beside_those_of_the_patterns():
    # Made up for the test.
    for text, want in [
        ("at +1 (826) 555-4081 190.137.223.204 or", [("phone", "+1 (826) 555-4081"), ("ip", "190.137.223.204")]),
        ("at +1 202 555 0143, 303-555-0178 or", [("phone", "+1 202 555 0143"), ("phone", "303-555-0178")]),
    ]:
        assert [(kind, text[a:b]) for kind, a, b in personal.find_spans([text])[0][1]] == want


def test_long_lists_of_numbers():
    # Made up for the test.
    phones = [f"({303 + i}) 555-0{100 + i}" for i in range(40)]
    for sign in (", ", " / ", " | "):
        text = f"staff: {sign.join(phones)} and more"
        assert [(kind, text[a:b]) for kind, a, b in personal.find_spans([text])[0][1]] == [("phone", p) for p in phones]
    assert personal.find_spans(["values " + ", ".join(f"{1.5 + 0.37 * i:.3f}" for i in range(100))]) == [([], [])]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "and", "slept"]) for _ in range(30))
    poor = lambda: " ".join(rng.choice(["BUY!!", "NOW!!", "$$$", "win###"]) for _ in range(30))
    docs = [(i, good() if i % 3 else poor()) for i in range(300)] + [(300, None), (301, " ")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(None, 1), (5, None)], "doc_id long, good int")
    rows = quality.resample(spark.createDataFrame(docs, "doc_id long, text string"), labels).collect()
    assert {r["doc_id"] for r in rows if r["selected"]} == {i for i in range(300) if i % 3}
    few = quality.resample(spark.createDataFrame(docs, "doc_id long, text string"), labels, keep=17).where("selected")
    assert few.count() == 17


def test_toxic_documents_are_dropped(spark, tmp_path):
    import corpus_pipeline

    # Made up for the test: every fifth good document has one insult, and only the first 200 are labelled.
    rng = random.Random(6)
    good = lambda i: " ".join([*(rng.choice(["the", "cat", "sat", "on", "a", "mat"]) for _ in range(60)), "Idiot!" if i % 5 == 0 else "friend"])
    docs = [(i, good(i) if i % 3 else "BUY!! NOW!! $$$ " * 9) for i in range(400)]
    labels = [(i, int(i % 3 > 0), int(i % 5 == 0 and i % 3 > 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(400) if i % 3 and i % 5}


def test_urls(spark):
    urls = ["http://A.Org/x/1?q#f", "https://b.com/good/7", "https://b.com/good/8/", "https://b.com/bad/9", "no host", None, "x://b.com?u", "http://b.com/bad/10"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("org", "/", "allow"), ("b.com", "/bad/9", "block"), ("a.org", "/x/", "block")]
    got = {r["page_id"]: r for r in urltree.judge_urls(pages, rules).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(8)] == [
        ("a.org", "/x/1", "a.org/x/"), ("b.com", "/good/7", None), ("b.com", "/good/8/", None), ("b.com", "/bad/9", "b.com/bad/9"),
        ("", "", None), ("", "", None), ("b.com", "", None), ("b.com", "/bad/10", None)]
    assert got[0]["verdict"] == "block" and got[7]["verdict"] == "block"


def test_urls_of_branches_without_rules(spark):
    hosts = [f"h{i}.com" for i in range(20)]
    urls = [f"http://{h}/{part}/{i}" for h in hosts for part in ("bad", "bad", "new") for i in range(5)]
    urls += ["http://other.net/bad/1", "http://other.net/bad/x/1", "http://other.net/new/1", "http://other.net/good/1", "http://a.org/good/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [(h, "/bad/", "block") for h in hosts] + [("org", "/", "allow")]
    got = {r["page_id"]: r for r in urltree.judge_urls(pages, rules).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert got[i]["verdict"] == ("block" if "/bad/" in url else "allow"), url
    assert [got[i]["template"] for i in range(len(urls) - 5, len(urls) - 1)] == ["*/bad/*", "*/bad/**", "**", "*/good/*"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_equals_the_library(name):
    """Texts put together from odd characters, with many kinds of white space."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    from audiencekit.llm.encoding import WordEncoder

    rng = random.Random(4)
    parts = ["a", "B", "é", "É", "ß", "12", "7", " ", " ", "\n", "\n\n", "\t", "\x0b", "\xa0", "\x85", " ", ".", ",.", "!!", "$$$", "'s", "it's",
             "<|endoftext|>", "<", "|", "-", "_", "{x}", "~", "é", "日本", "İ", "ǅ", ".\nU", "\r\n", "½", "٣"]
    texts = ["a \xa0 \xa0 b", *("".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(20_000))]
    path = f"{TOKENIZERS}/{name}"
    ids, bounds = WordEncoder(path).encode(pa.array(texts))
    for i, found in enumerate(Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        assert found.ids == ids[bounds[i] : bounds[i + 1]].tolist(), ascii(texts[i])


def test_documents_may_have_the_columns_of_the_labels(spark):
    docs = spark.createDataFrame([(i, "bad word here" if i < 6 else "fine text here", 1, 0) for i in range(12)],
                                 "doc_id long, text string, toxic int, quality int")
    labels = spark.createDataFrame([(i, int(i < 6)) for i in range(12)], "doc_id long, toxic int")
    assert quality.toxic_words(docs, labels) == ["bad", "word"]
    assert {r["doc_id"] for r in quality.drop_toxic(docs, labels).collect()} == set(range(6, 12))


def test_url_templates_use_whole_paths(spark):
    """Paths that differ only in their fifth part are told apart on a host without rules."""
    urls = [f"http://s{n}.com/a/b/c/x/{part}/{n}" for n in range(40) for part in ("good", "bad")]
    urls += ["http://other.org/a/b/c/x/good/7", "http://other.org/a/b/c/x/bad/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = (("com", "/a/b/c/x/good/", "allow"), ("com", "/a/b/c/x/bad/", "block"))
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in urltree.judge_urls(pages, rules).collect()}
    assert found[80] == (None, "allow") and found[81] == (None, "block")


def test_the_plan_of_judged_urls_reads_pages_once(spark):
    pages = spark.createDataFrame([(1, "http://b.com/good/7")], "page_id long, url string")
    plan = urltree.judge_urls(pages, [("b.com", "/bad/", "block")])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1


def test_later_jobs_free_the_words_of_an_encoder():
    encoding.word_encoder(f"{TOKENIZERS}/word_bpe_49k.json")
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["one two three four five"])], ["doc_id", "text"])
    assert next(overlap._describe(4)(iter([batch]))).num_rows == 1
    assert encoding.word_encoder.cache_info().currsize == 0


def test_fragments_of_sets_are_sent_once(spark):
    sets = {b"a": [1, 2, 3, 4], b"b": [1, 2, 3, 4, 5], b"c": [1, 2, 8, 9]}
    rows = [(node, i % 4, [x for x in own if x % 4 == i % 4]) for node, own in sets.items() for i in range(4)]
    parts = spark.createDataFrame(rows * 2, "node binary, fragment int, part array<long>").dropDuplicates(["node", "fragment"])
    pairs = spark.createDataFrame([(b"a", b"b", 9), (b"a", b"c", 8)], "a binary, b binary, sizes int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = overlap._confirmed(pairs, lambda _: parts, 80)
        assert [(bytes(r["a"]), bytes(r["b"])) for r in found.collect()] == [(b"a", b"b")]
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_distinct_pairs_that_share_a_hash():
    pairs = np.array([7, 3, 7, 0, 9, 3, 7])
    found, which, counts = grammar._distinct(pairs, pairs % 2)
    assert found.tolist() == [0, 3, 7, 9] and counts.tolist() == [1, 2, 3, 1]
    assert found[which].tolist() == pairs.tolist()
