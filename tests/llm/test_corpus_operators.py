"""Corpus operators against brute-force versions and round trips, on small rows made up for the tests."""

import os
import random
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardstat.llm import (chunks, languages, near_duplicates, packing, passages, quality_rules, subwords, toxicity,
                          training_order, vector_search, web_archive)
from wardstat.session import scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, _id string"
BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, a near copy, a shared passage, and odd rows."""
    base, passage = words(1, 200), words(2, 40)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(words(3, 60) + passage + words(4, 60)),
             " ".join(words(5, 30) + passage), None, "", " \n\t ", "two words", "Two  WORDS", " ".join(words(6, 4000)),
             "\n".join(["the same line of text"] * 30), "é ☃ ▁ \x1c <|endoftext|>  x "]
    return [(i, t, "en", None, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements_and_policies(spark, documents, nothing):
    assert quality_rules.measure_text("a b\na b\n#c") == (5, 6, 1, 3, 1, 0, 0)
    assert quality_rules.measure_text(" ".join("abcdefgh" * 2))[5] == 16
    ledger = quality_rules.ledger(documents)
    kept = {r.doc_id for r in quality_rules.keep_documents(documents).collect()}
    assert kept == {0, 1, 2, 3, 4, 10}
    assert {r.doc_id for r in ledger.where(quality_rules.passes(F.col("fail_bits"), "standard-1")).collect()} == kept
    few = {r.rule: r for r in quality_rules.ablations(ledger).collect()}["few_words"]
    assert (few.failed, few.failed_alone, few.kept) == (6, 5, 6)
    assert quality_rules.keep_documents(nothing).columns == documents.columns


def brute_groups(rows, width, percent):
    sets, root = {}, {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
        root[i] = i
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_brute_force(spark, documents, rows, width, percent):
    got = near_duplicates.group_near_duplicates(documents, percent, width, chunk_bytes=3000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(rows, width, percent)


def test_grouping_near_duplicates_leaves_no_texts_in_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
        found = {}
        while files.hasNext():
            file = files.next()
            if file.getName().startswith("shuffle_"):
                found[file.getName()] = file.length()
        return found

    df = spark.createDataFrame([(i, " ".join(words(100 + i // 2, 2000))) for i in range(200)], "doc_id long, text string")
    before = shuffled()
    groups = near_duplicates.group_near_duplicates(df, 90, 3, chunk_bytes=300_000)
    for _ in range(20):  # files are removed in the background
        left = sum(size for name, size in shuffled().items() if name not in before)
        if left < 200_000:
            break
        time.sleep(0.5)
    assert left < 200_000
    assert all(r.component_id == r.doc_id // 2 * 2 for r in groups.collect())


def test_chunks_hold_ranges_of_ids_and_are_numbered_without_python(spark):
    ids = [None, None, -7, 0, 0, 1 << 60, *range(3, 90)]
    df = spark.createDataFrame([(i, "x" * 10) for i in ids], "doc_id long, text string")
    for chunk_bytes, least in ((1 << 20, 1), (100, 8), (10, 60)):
        rows, n = chunks.in_chunks(df, "doc_id", "text", chunk_bytes)
        # each Python step that shares a task with another one keeps a further worker, and its memory, alive
        assert "Python" not in rows._jdf.queryExecution().executedPlan().toString()
        found = sorted(((r.doc_id is not None, r.doc_id or 0), r["_chunk"]) for r in rows.collect())
        numbers = [chunk for _, chunk in found]
        assert numbers == sorted(numbers) and numbers[0] == 0 and numbers[-1] < n
        assert len(set(numbers)) >= least and len(dict(found)) == len(set(found))


def test_unconnected_nodes_meet_once_however_many_entries_they_share(spark):
    entries = np.arange(40)
    samples = near_duplicates._samples(entries, np.zeros(40, int), 1).to_pylist()[0]
    found = spark.createDataFrame([(i, 100, entries.tolist(), samples, [0] * 4) for i in range(6)],
                                  "id long, n long, entries array<long>, samples array<long>, parity array<long>")
    groups = spark.createDataFrame([(i, 0) for i in range(4)], "id long, component long")
    pairs = [(r.a, r.b) for r in near_duplicates._apart(found, groups, 80).collect()]
    assert sorted(pairs) == sorted([(i, j) for i in range(4) for j in (4, 5)] + [(4, 5)])


def test_chain_of_near_duplicates_is_one_group(spark):
    base = words(7, 100)
    chain = [(i, " ".join(["new"] * 0 + [f"x{k}" for k in range(2 * i)] + base[2 * i:])) for i in range(12)]
    df = spark.createDataFrame(chain + [(None, "no id"), (3, chain[3][1])], "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(df, 90, 3).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: g for i, (_, g) in brute_groups(chain, 3, 90).items()}


def test_pipeline_drops_only_copies_where_ids_repeat_or_are_missing(spark):
    one, two, three, four = (" ".join(words(seed, 50)) for seed in (11, 12, 13, 14))
    rows = [(1, one), (1, two), (10, three), (9, three), (None, four), (None, four), (None, one), (2, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    want = [(1, one), (1, two), (9, three), (None, four), (2, None), (2, "")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, want))


def test_pipeline_stages_keep_all_columns(spark):
    """Columns named like those that the operators use themselves."""
    names = ["score", "evidence", "n_words", "n_removed", "_row", "_chunk", "n_chars", "component_id"]
    rows = [(i, " ".join(words(20 + i, 60)), *range(10 * i, 10 * i + len(names))) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    folder = scratch_dir(spark, "stages")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(map(tuple, stage(spark, docs, folder).collect())) == rows


def test_repeated_passages_match_brute_force(spark, documents, nothing, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        w = (text or "").encode().split()
        gone = [False] * len(w)
        for s in range(len(w) - 19):
            if (run := tuple(w[s:s + 20])) in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(run)
        want[i] = (len(w), sum(gone), [x.decode() for x, g in zip(w, gone) if not g])
    got = passages.remove_repeated_passages(documents, chunk_bytes=3000)
    assert {r.doc_id: (r.n_words, r.n_removed, [x.decode() for x in (r.text or "").encode().split()])
            for r in got.collect()} == want
    assert want[4][1] == 40 and got.columns[:5] == documents.columns
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_packing_holds_every_token_once(spark, documents, nothing, rows):
    packed = packing.pack_documents(documents, BPE, length=256, with_ids=True).collect()
    encoder = packing.TokenEncoder(BPE)
    for i, text, *_ in rows:
        pieces = sorted((r.start, r.ids, r.ids_crc32) for r in packed if r.doc_id == i)
        assert b"".join(ids for _, ids, _ in pieces) == encoder.encode(text).astype("<u4").tobytes()
        assert all(zlib.crc32(ids) == crc for _, ids, crc in pieces)
    used = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) == 256
    assert packing.pack_documents(nothing, BPE).count() == 0


def test_best_fit_takes_the_tightest_room():
    assert packing.best_fit_decreasing([6, 5, 4, 5, 3, 7], 10) == [[5, 4], [0, 2], [1, 3]]


def test_encoder_matches_the_vocabulary_file():
    from tokenizers import Tokenizer

    text = "It's  a naïve test, 1234!\n\n of wörds ☃"
    assert packing.TokenEncoder(BPE).encode(text)[:-1].tolist() == Tokenizer.from_file(BPE).encode(text).ids


@pytest.mark.parametrize("text", [" " * 1_000_000 + "a", "\n" * 1_000_000])
def test_encoder_survives_long_white_space(text):
    from tokenizers import Tokenizer

    want = Tokenizer.from_file(BPE).encode(text, add_special_tokens=False).ids
    assert packing.TokenEncoder(BPE).encode(text)[:-1].tolist() == want


def test_large_ids_stay_whole_beside_null_ones(spark):
    big = (1 << 60) + 1
    df = spark.createDataFrame([(None, "a"), (big, "b"), (big + 2, "b")], "doc_id long, text string")
    assert {r.doc_id for r in packing.pack_documents(df, BPE).collect()} == {None, big, big + 2}
    pages = df.select(F.col("doc_id").alias("page_id"), F.lit("http://a").alias("url"), F.col("text").alias("html"))
    folder = scratch_dir(spark, "large-ids")
    web_archive.write_archive(pages, folder)
    got = {r.page_id: r.refers_to for r in web_archive.look_up(spark, folder, pages).collect()}
    assert got == {None: None, big: None, big + 2: big}


def test_encoder_knows_added_tokens():
    from tokenizers import Tokenizer

    text = "one text  <|endoftext|> \n another<|endoftext|><|endoftext|>."
    want = Tokenizer.from_file(BPE).encode(text, add_special_tokens=False).ids
    assert want.count(50256) == 3
    assert packing.TokenEncoder(BPE).encode(text)[:-1].tolist() == want


def test_training_order_is_a_permutation_and_resumes(spark, documents, nothing):
    for size in (1, 2, 5, 1000):
        assert sorted(training_order.permute(np.arange(size), size, 3).tolist()) == list(range(size))
    folder = scratch_dir(spark, "order-test")
    training_order.write_training_order(documents, BPE, folder, key=5, length=64, shard_bytes=2000)
    every = {r.slot: bytes(r.ids) for r in training_order.read_training_order(spark, folder).collect()}
    assert sorted(every) == list(range(len(every)))
    later = {r.slot: bytes(r.ids) for r in training_order.read_training_order(spark, folder, 10).collect()}
    assert later == {s: ids for s, ids in every.items() if s >= 10}
    tokens = sum(r.length for r in packing.pack_documents(documents, BPE).collect())
    assert 0 <= len(every) * 64 - tokens < 64 * documents.rdd.getNumPartitions()


def test_archive_round_trip(spark):
    pages = [(1, "http://a.example.com/x?q=1", "<p>ü</p>"), (2, "http://b.example.com/", "<p>ü</p>"),
             (3, None, None), (4, "http://[bad", ""), (5, "http://a.example.com/x?q=1", "other"), (None, "http://c", "z")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = scratch_dir(spark, "archive-test")
    web_archive.write_archive(df, folder)
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload)
           for r in web_archive.look_up(spark, folder, df).collect()}
    assert got == {1: ("response", None, 9, "<p>ü</p>".encode()), 2: ("revisit", 1, 9, None),
                   3: ("response", None, 0, b""), 4: ("revisit", 3, 0, None), 5: ("response", None, 5, b"other"),
                   None: ("response", None, 1, b"z")}
    assert web_archive.reversed_host_key("HTTP://M.Example.com:80/a#b") == "com,example,m)/a"


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(np.round(rng.normal(size=(300, 8)), 1))]
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0]), (904, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    x = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256)
    want = []
    for q in range(0, 300, 50):
        order = sorted((-int(x[q] @ x[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    got = vector_search.top_k(df, df.where("vec_id % 50 = 0"), 5, block_rows=100).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_sampled_pieces_are_reproducible_and_lossless(documents, nothing, rows):
    sampler = subwords.SubwordSampler(PIECES)
    got = subwords.segment_documents(documents, sampler)
    first = {r.doc_id: r.pieces for r in got.collect()}
    assert {i: sampler.decode(p and np.array(p)) for i, p in first.items()} == {r[0]: r[1] for r in rows}
    assert got.where("NOT lossless").isEmpty()
    again = subwords.segment_documents(documents.repartition(3), sampler, block_chars=50)
    assert {r.doc_id: r.pieces for r in again.collect()} == first
    assert subwords.segment_documents(nothing, sampler).isEmpty()


def test_languages_and_toxicity_on_unseen_texts(spark, nothing):
    """Invented syllables stand for two languages and for an insult."""
    rng = random.Random(8)
    text = lambda syllables, n=30: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))
    kinds = {"aa": ["ba", "lo", "mi"], "bb": ["krt", "esch", "ung"]}
    rows = [(i, text(kinds[k]) + (" grumblefoo" if i % 4 < 2 else ""), k, None, "")
            for i, k in enumerate(["aa", "bb"] * 60)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = languages.fit_languages(df.where("doc_id < 80"))
    seen = languages.identify_languages(df.where("doc_id >= 80"), model)
    assert seen.where("lang_pred <> lang").count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in languages.identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert languages.fit_languages(nothing).names == []

    labels = df.where("doc_id < 80").select("doc_id", (F.col("doc_id") % 4 < 2).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(df.where("doc_id >= 80"), toxicity.fit_toxicity(df, labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 < 2) for r in scored)
    none = toxicity.fit_toxicity(nothing, labels)
    assert {r.score for r in toxicity.score_toxicity(odd, none).collect()} == {0.0}


def test_toxicity_tells_long_words_apart(spark):
    """Invented words stand for an insult and for a harmless word that differs from it only at its end."""
    rng = random.Random(9)
    text = lambda word: " ".join(rng.choices(["balo", "miba", "lomi", "baba", "milo", "loba"], k=20) + [word])
    rows = [(i, text(word), int(word == "grumblefoo")) for i, word in enumerate(["grumblefoo", "grumblebar"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.select("doc_id", "text"), df.where("doc_id < 100").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(df.where("doc_id >= 100"), model).collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in scored)


def test_toxicity_learns_words_of_few_toxic_texts(spark):
    """Invented words stand for insults; one of them is found in three of 200 toxic texts."""
    rng = random.Random(9)
    text = lambda word: " ".join(rng.choices(["balo", "miba", "lomi", "baba", "milo", "loba"], k=20) + [word])
    kinds = ["grumblefoo", "calm"] * 197 + ["zankwort"] * 3 + ["calm"] * 3
    known = [(i, text(word), int(word != "calm")) for i, word in enumerate(kinds)]
    asked = [(1000 + i, text(word), None) for i, word in enumerate(["zankwort", "calm"] * 5)]
    df = spark.createDataFrame(known + asked, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.select("doc_id", "text"), df.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(df.where("doc_id >= 1000"), model).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 2 == 0) for r in scored)


def test_words_are_the_same_in_ascii_and_other_texts():
    text = "".join(f"Ab{chr(c)}cD " for c in range(128))
    assert toxicity.words(text) + toxicity.words("é") == toxicity.words(text + "é")


def test_toxicity_neighbours_match_brute_force():
    """Invented vectors of four kinds, so that blocks of other kinds can be skipped."""
    rng = np.random.default_rng(3)
    full = rng.random((700, 200)).astype(np.float32) * (rng.random((700, 200)) < np.linspace(0.01, 0.5, 200))
    full[:, 0] += 0.1
    full[np.arange(700), 196 + np.arange(700) % 4] += 9
    full /= np.linalg.norm(full, axis=1, keepdims=True)
    vectors = [(np.flatnonzero(v).astype(np.int32), v[v > 0]) for v in full]

    def index_of(n):
        return toxicity.BlockMaxIndex(*map(np.concatenate, zip(*vectors[:n])), np.count_nonzero(full[:n], axis=1), 200)

    index = index_of(680)
    got, want = index.cosines(vectors[680:], 15), (full[680:] @ full[:680].T)[:, index.order]
    assert 0 < index.blocks.shape[2] < 200
    assert np.allclose(np.sort(got)[:, -15:], np.sort(want)[:, -15:], atol=1e-6)
    assert np.allclose(got[got > 0], want[got > 0], atol=1e-6) and (got == 0).mean() > 0.3
    few = index_of(3)
    assert np.allclose(few.cosines(vectors[3:5], 15), (full[3:5] @ full[:3].T)[:, few.order], atol=1e-6)


def test_building_the_toxicity_index_takes_little_more_memory_than_the_index():
    rng = np.random.default_rng(4)
    terms = (np.arange(50) * 100 + rng.integers(0, 100, (20_000, 50))).astype(np.int32).ravel()
    weights, lengths = rng.random(len(terms), np.float32), np.full(20_000, 50)
    tracemalloc.start()
    try:
        index = toxicity.BlockMaxIndex(terms, weights, lengths, 5_000)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(index.rows) == len(terms) and peak < 1.7 * (index.rows.nbytes + index.weights.nbytes)


def test_calibrated_votes_are_probabilities():
    rng = np.random.default_rng(5)
    votes = rng.uniform(0.01, 0.99, 20_000)
    truth = 1 / (1 + np.exp(-2 * toxicity.log_odds(votes) + 1))
    slope, shift = toxicity.calibrate(votes, (rng.random(len(votes)) < truth).astype(int))
    assert abs(slope - 2) < 0.1 and abs(shift + 1) < 0.1
    assert toxicity.calibrate(np.zeros(0), np.zeros(0)) == (1, 0)


def test_rare_characters_do_not_slow_down_decoding():
    sampler = subwords.SubwordSampler(PIECES)

    def seconds(text):
        ids, taken = sampler.encode([text], np.array([1]))[0], []
        for _ in range(7):
            start = time.perf_counter()
            assert sampler.decode(ids) == text
            taken.append(time.perf_counter() - start)
        return min(taken)

    plain = "the patient was seen again after two weeks " * 5000
    assert seconds(plain + "\U00013000") < 1.7 * seconds(plain)
