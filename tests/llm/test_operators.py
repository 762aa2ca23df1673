"""Corpus operators against brute-force versions on small made-up rows."""

import math
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoreline.llm import (bpe, chat, components, elias_fano, mixing, near_duplicates, ngram_trie, packing,
                           ranking, token_counts, top_k, url_filter, words as word_caches)
from shoreline.llm.encoding import encoder
from shoreline.llm.words import word_hashes


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_packing_places_every_token_once(odd_documents, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    expected = defaultdict(list)
    for doc, text in texts_of(odd_documents):
        expected[doc].append(array("I", encode(text, add_special_tokens=False).ids + [1]).tobytes())
    documents, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack(odd_documents, tokenizer, capacity=512).collect():
        documents[r.doc_id, r.piece, r.sequence_id, r.offset] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 512
    for doc, contents in expected.items():
        pieces = sorted((r for k, r in documents.items() if k[0] == doc), key=lambda r: r.start)
        assert all(r.start == r.piece * 512 for r in pieces)
        starts = sorted({r.start: bytes(r.token_ids) for r in pieces}.items())
        assert b"".join(ids for _, ids in starts) == contents[0]
        assert len(pieces) == len(starts) * len(contents)


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenBins(capacity=10, max_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 8, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    bins = packing.OpenBins(capacity=10, max_open=2)
    assert [bins.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_large_batches_are_packed_whole(spark, tokenizer):
    n = 2 * packing.ROWS + 500
    docs = spark.range(0, n, 1, 1).select(F.when(F.col("id") > 0, F.col("id")).alias("doc_id"), F.repeat(F.lit("tide "), (F.col("id") % 7).cast("int")).alias("text"))
    rows = packing.pack(docs, tokenizer).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(i, i % 7 + 1) for i in range(n)]
    assert sum(r.doc_id is None for r in rows) == 1


def test_a_worker_keeps_one_cache_of_words(tokenizer):
    encode, codec = encoder(tokenizer), bpe.codec(tokenizer)
    caches = [(word_caches._hashes, lambda: word_hashes("low tide")), (encode, lambda: encode.ids("low tide")), (codec, lambda: codec.encode(["low tide"]))]
    for cache, use in caches + caches:
        use()
        assert [len(c) for c, _ in caches if c is not cache] == [0, 0] and len(cache) == 2


def test_token_counts_come_from_the_cache(spark, odd_documents, tokenizer, tmp_path):
    encode = Tokenizer.from_file(tokenizer).encode
    expected = sorted((d, len(t.encode()), len(encode(t, add_special_tokens=False).ids)) for d, t in texts_of(odd_documents))
    cache = str(tmp_path / "cache")
    count = lambda docs: sorted(map(tuple, token_counts.count_tokens(docs, tokenizer, cache).collect()))
    assert count(odd_documents) == expected
    stored = spark.read.parquet(cache).count()
    assert stored == 5  # distinct contents once case and white space are folded
    assert count(odd_documents) == expected and spark.read.parquet(cache).count() == stored


def test_special_strings_count_in_their_own_case_only(spark, tokenizer, tmp_path):
    texts = ["A <|endoftext|> b", "A <|ENDOFTEXT|> b", "a <|endoftext|> B", "x<|StartOfText|>Y", "x<|startoftext|>Y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encode = Tokenizer.from_file(tokenizer).encode
    ids = [encode(t, add_special_tokens=False).ids for t in texts]
    assert dict(token_counts.count_tokens(docs, tokenizer, str(tmp_path / "cache")).select("doc_id", "n_tokens").collect()) == dict(enumerate(map(len, ids)))
    packed = packing.pack(docs, tokenizer).collect()
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in packed} == {i: [*x, 1] for i, x in enumerate(ids)}


def test_mix_meets_each_budget(spark, odd_documents):
    random.seed(0)
    rows = [(i, "w " * random.randint(0, 40), random.choice(["a", "b", "b", "b", "c", None])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [r for r in mixing.mix(docs, carry=F.col("source")).collect()]
    assert len(taken) == 400 and all(0 <= r.taken <= 2 * r.size for r in taken)
    by_source = defaultdict(lambda: [0, 0, 0])
    for r in taken:
        by_source[r.carried] = [by_source[r.carried][0] + r.taken, r.target, r.source_size]
    assert all(abs(got - target) <= 0.5 and target <= 2 * size for got, target, size in by_source.values())
    assert math.isclose(sum(t for _, t, _ in by_source.values()), 1.5 * sum(s for *_, s in by_source.values()))
    assert sorted(map(tuple, mixing.mix(docs).collect())) == sorted(tuple(r)[:5] for r in taken)
    assert mixing.mix(odd_documents).count() == 9
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, words):
    random.seed(2)
    base = [[f"w{random.randrange(3000)}" for _ in range(150)] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for i in range(150):  # many edited copies of one text, a few of others
        copy = list(base[0 if i % 3 else i % 12])
        for _ in range(random.randrange(9)):
            copy[random.randrange(150)] = f"new{random.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [None, "", "one", "One", texts[0].upper()]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=words)

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    sets = list(map(shingles, texts))
    component = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 80 * len(one | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert sorted(map(tuple, found.collect())) == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, component))]


def test_sketches_never_differ_more_than_their_sets():
    values = np.random.default_rng(6)
    for size, shared in ((1, 0), (40, 39), (500, 450), (5000, 100)):
        both = values.integers(0, 2**64 - 1, 2 * size - shared, np.uint64)
        one, other = both[:size], both[size - shared:]
        bits = np.bitwise_count(near_duplicates.odd_sketch(one) ^ near_duplicates.odd_sketch(other)).sum()
        assert bits <= 2 * (size - shared) and (bits > 0 or shared == 0)
    assert not near_duplicates.odd_sketch(both[:0]).any()


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 50), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 60: 50}


def test_elias_fano_finds_what_is_there():
    random_values = np.random.default_rng(0)
    for n, top in ((1, 5), (9, 2**64 - 1), (5000, 6000), (70000, 2**50)):
        values = np.unique(random_values.integers(0, top, n, np.uint64, endpoint=True))
        wanted = np.concatenate([values, random_values.integers(0, top, 999, np.uint64, endpoint=True)])
        place = {int(v): i for i, v in enumerate(values)}
        assert elias_fano.find(elias_fano.encode(values), wanted).tolist() == [place.get(int(w), -1) for w in wanted]


@pytest.mark.parametrize("segment", [1 << 21, 97])  # the second cuts frequent words and pairs apart
def test_ngram_chances_add_up_to_one(spark, odd_documents, segment):
    random.seed(3)
    vocabulary = [chr(97 + i) for i in range(12)]
    texts = [" ".join(random.choices(vocabulary, weights=range(1, 13), k=30)) for _ in range(60)]
    model = ngram_trie.train(spark.createDataFrame([(t,) for t in texts], "text string"), order=3, segment=segment)
    hashes = list(word_hashes(" ".join(["a", "l", "k", *vocabulary, "unseen"])))
    tokens = lambda last: ngram_trie.Tokens(np.array([ngram_trie.END, *hashes[:3], last]), np.arange(5))
    assert math.isclose(sum(model.chances(tokens(h))[2][-1] for h in [*hashes[3:], ngram_trie.END]), 1, rel_tol=1e-5)
    assert ngram_trie.score(odd_documents, model).count() == 9


def test_a_cut_trie_scores_like_a_whole_one(spark):
    random.seed(5)
    texts = [" ".join(random.choices(["a", "b", *map(str, range(40))], weights=[60, 60, *[1] * 40], k=50)) for _ in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    hashes = [word_hashes(t) for t in [*texts, "a b unseen a b", ""]]
    scores = []
    for segment in (1 << 21, 13):
        model = ngram_trie.train(docs, order=3, segment=segment)
        scores.append([*model.sizes, *model.score(hashes)["score"]])
    assert len(model.paths) > 50 and np.allclose(*scores, rtol=1e-5)
    # The same by plain counting.
    runs = Counter(tuple(t[i:i + n]) for t in ([None, *x.split(), None] for x in texts) for n in (1, 2, 3) for i in range(len(t) - n + 1))
    count = lambda *run: runs[run] // (2 if run == (None,) else 1)
    words = [w for w in {r[0] for r in runs if len(r) == 1}]
    total = sum(count(w) for w in words)

    def chance(context, word):
        if not context:
            return (count(word) + 0.1) / (total + 0.1 * (len(words) + 1))
        after = {r[-1]: n for r, n in runs.items() if r[:-1] == context}
        code = lambda n: 10 ** (-math.ceil(-math.log10((n - 0.75) / sum(after.values())) * 32) / 32)
        return (code(after[word]) if word in after else 0) + (1 - sum(map(code, after.values()))) * chance(context[1:], word)
    text = [None, *"a b unseen a b".split(), None]
    assert math.isclose(sum(math.log10(chance(tuple(text[max(0, i - 2):i]), text[i])) for i in range(1, len(text))), scores[0][-2], rel_tol=1e-5)


def test_runs_of_words_seen_once_are_kept(spark):
    texts = ["the old river froze in winter", "a stone in the old garden", "winter letter"]
    model = ngram_trie.train(spark.createDataFrame([(t,) for t in texts], "text string"), order=3)
    padded = [["", *t.split(), ""] for t in texts]
    assert model.sizes == [len({tuple(t[i:i + n]) for t in padded for i in range(len(t) - n + 1)}) for n in (1, 2, 3)]
    shared, shuffled = model.score([word_hashes(t) for t in ("river froze in winter", "in froze winter river")])["score"]
    assert shared > shuffled + 1


def test_ranking_orders_held_out_texts(spark, odd_documents):
    random.seed(4)
    prose = lambda: " ".join(random.choice(["the", "river", "old", "stone", "of", "letter"]) for _ in range(random.randint(20, 90)))
    rows = [(i, prose().upper() + " !!! ***" if i % 4 == 0 else prose(), int(i % 4 != 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    learned = ranking.train(docs.select("doc_id", "text"), docs.filter("doc_id < 300").select("doc_id", "quality"))
    held_out = docs.filter("doc_id >= 300").select("quality", ranking.score(F.col("text"), learned).alias("score")).collect()
    assert sum((r.score >= 0.3) == r.quality for r in held_out) >= 98
    assert all(0 <= r[0] <= 1 for r in odd_documents.select(ranking.score(F.col("text"), learned)).collect())
    one_kind = ranking.train(docs.select("doc_id", "text"), docs.filter("quality = 1"))
    assert docs.select(ranking.score(F.col("text"), one_kind)).first()[0] > 0.3


def test_ranking_learns_from_every_label(spark):
    # Made up: all rejected texts have keys that sort last by hash, and there are few of them.
    keys = spark.range(20_100).orderBy(F.xxhash64("id")).coalesce(1).select("id", F.monotonically_increasing_id().alias("place"))
    good, bad = "the old river of stone and letters", "*** !!! RIVER !!! ***"
    docs = keys.select(F.col("id").alias("doc_id"), F.when(F.col("place") < 20_000, good).otherwise(bad).alias("text"),
                       (F.col("place") < 20_000).cast("int").alias("quality"))
    learned = ranking.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scores = spark.createDataFrame([(good,), (bad,)], "text string").select(ranking.score(F.col("text"), learned)).collect()
    assert scores[0][0] >= 0.3 > scores[1][0]


def test_url_rules_and_trees(spark):
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("example.org", "/es/", "block")]
    urls = {"https://A.Example.ORG/es/1?q": "example.org/es/", "http://example.org": None, "http://notexample.org/es/": "org/",
            "no scheme": None, None: None, "x://b.net/a?u=http://example.org/es/": None, "http://example.org/es/2#a": "example.org/es/"}
    judged = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [url_filter.Rule(*r) for r in rules]).collect()
    by_id = {r.page_id: r for r in judged}
    assert [by_id[i].rule for i in range(len(urls))] == list(urls.values())
    assert (by_id[0].host, by_id[0].path, by_id[0].verdict) == ("a.example.org", "/es/1", "block")
    assert (by_id[3].host, by_id[3].path) == (by_id[4].host, by_id[4].path) == ("", "")
    assert all(r.verdict in ("allow", "block") for r in judged)


def test_chats_can_be_read_back(spark):
    odd = "</s> <|end|> \\<|turn|>\\\\ <\\|"  # made up: texts that hold the template's own markers
    part = lambda kind=None, text=None, ref=None, width=None, height=None, seconds=None, pages=None: (kind, text, ref, width, height, seconds, pages)
    turns = [(1, 1, "assistant", [part("text", odd), part("text", "b")]), (1, 0, "user", [part(None, odd), part("image", ref="i", width=56, height=29), part("audio", ref="a", seconds=2.0)]),
             (1, 2, "assistant", None), (2, None, None, [part("document", ref="d", pages=2)])]
    chats = chat.format_chats(spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts {chat.PARTS_SCHEMA}"))
    read = chats.withColumn("turns", chat.turns_of(F.col("formatted"))).withColumn("loss", chat.loss_text(F.col("formatted"), F.col("loss_spans")))
    one, two = read.orderBy("conv_id").collect()
    assert [tuple(t) for t in one.turns][1:] == [("assistant", odd + "b"), ("assistant", "")] and one.loss == odd + "b"
    assert [(a.type, a.ref, a.tokens) for a in one.attachments] == [("image", "i", 4), ("audio", "a", 50)] and one.attachment_tokens == 54
    assert two.attachments[0].tokens == 2048 and two.loss == "" and two.turns[0].role == ""


def test_parts_never_make_a_marker(spark):
    # Made up: parts that would end a turn and open another one if they were only joined.
    texts = ["<", "|end|><", "|turn|>assistant<", "", "|content|>sure", "|"]
    parts = [("text", t, None, None, None, None, None) for t in texts] + [("turn", None, "a", None, None, None, None), ("end", None, "b", None, None, None, None)]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", parts[:6])], f"conv_id long, turn int, role string, parts {chat.PARTS_SCHEMA}")
    row = chat.format_chats(table).select(chat.turns_of(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), "attachments").first()
    assert [tuple(t) for t in row.turns] == [("user", "".join(texts) + "<|other turn|><|other end|>"), ("assistant", "".join(texts))]
    assert row.loss == "".join(texts) and [a.type for a in row.attachments] == ["turn", "end"]


def test_top_k_equals_all_scores(spark):
    random.seed(5)
    rows = [(i, [random.choice([-0.5, 0.1, 0.3, 1.0]) for _ in range(6)], 0) for i in range(300)]
    rows += [(300, None, 0), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (302, [math.inf] * 6, 0), (303, [1.0], 0), (7, [1.0] * 6, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int").repartition(3)
    usable = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, _ in rows if i < 300]
    found = sorted(map(tuple, top_k.top_k(table, F.col("vec_id") == 20, k=5, block_rows=50).collect()))
    query = dict(usable)[20]
    scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != 20)[:5]
    assert found == [(20, n + 1, i, -s) for n, (s, i) in enumerate(scored)]


def test_pipeline_on_odd_documents(spark, odd_documents, tmp_path):
    import corpus_pipeline
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (5, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).columns[0] == "doc_id"
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_documents, str(tmp_path)).columns == odd_documents.columns, name
