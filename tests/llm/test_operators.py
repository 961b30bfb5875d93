"""Every operator against a brute-force version or an exact round trip, on small rows that hold
nulls, empty and long texts, repeated rows and columns with clashing names."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshow.llm import byte_bpe, embedding_dups, jaccard_join, line_index, neighbours, packing, quality, revisits, secrets, token_store
from lakeshow.llm.shingles import shingle_rows
from lakeshow.llm.word_tokens import WORD_TOKENIZER, WordEncoder
from lakeshow.operators.storage import scratch_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = "the of river stone light Garden seven paper; morning! glass wind, house road".split(" ")


def prose(seed, n):
    picked = random.Random(seed)
    return " ".join(picked.choice(WORDS) + str(picked.randrange(40)) for _ in range(n))


BASE = prose(1, 120)
TEXTS = [BASE, BASE, BASE.upper(), BASE + " one more", prose(2, 80), None, "", " \n\t", "two words", "Two  WORDS", "é日本 ́x", prose(3, 9000),
         "a shared line of text\nown words here 1\nA shared line of text ", "own words here 2\na shared line of text", "x" * 40_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "clash", 1) for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_lines int").repartition(3)


def sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingles_match_word_tuples():
    for text, hashes in zip(TEXTS, shingle_rows(pa.array(TEXTS))):
        assert len(hashes) == len(sets(text))


def groups_of_all_pairs(texts):
    own = [sets(x) for x in texts]
    label = list(range(len(own)))
    for i in range(len(own)):
        for j in range(i):
            if own[i] and 100 * len(own[i] & own[j]) >= 75 * len(own[i] | own[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return {i: (len(x), label[i]) for i, x in enumerate(own)}


def test_similar_documents_match_all_pairs(spark, docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == groups_of_all_pairs(TEXTS)
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_similar_documents_meet_when_a_passage_is_spread_over_tasks(spark, monkeypatch):
    """Long texts hold a passage that a dozen short ones hardly add to, and its sets take several tasks."""
    passage = prose(4, 12)
    texts = [prose(100 + i, 120) + " " + passage for i in range(30)] + [f"{passage} ending{i}" for i in range(12)]
    monkeypatch.setattr(jaccard_join, "SALTED", 20)
    settings = {"spark.sql.shuffle.partitions": "61", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == groups_of_all_pairs(texts)


def test_a_large_group_of_barely_similar_texts_stays_one_group(spark):
    """Many texts around one passage, each with words of its own, next to others that only share it."""
    passage = prose(6, 150)
    texts = [passage + " " + prose(500 + i, 12 + i % 9) for i in range(150)] + [passage + " " + prose(900 + i, 160) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == groups_of_all_pairs(texts)


def test_prefix_tree_counts_overlaps_exactly():
    pick = random.Random(5)
    members = [np.array(sorted(pick.sample(range(60), pick.randrange(1, 50))), np.uint64) for _ in range(200)]
    leader = np.array(sorted(pick.sample(range(60), 40)), np.uint64)
    want = [100 * len(set(leader) & set(x)) >= 75 * len(set(leader) | set(x)) for x in members]
    assert jaccard_join.tree_overlaps(leader, members, 75) == want


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 1 << 63, 9000).astype(np.uint64)
    for sizes in [(1, 1), (300, 290), (300, 900), (4000, 9000)]:
        a, b = (np.unique(rng.choice(pool[:max(sizes)], n, replace=False)) for n in sizes)
        bound = jaccard_join.least_difference(jaccard_join.sketch(a), jaccard_join.sketch(b))
        assert bound <= len(np.setxor1d(a, b))
    assert jaccard_join.least_difference(jaccard_join.sketch(pool[:400]), jaccard_join.sketch(pool[400:800])) > 2 * 400 // 7


def test_word_encoder_equals_the_tokenizer():
    encoder = WordEncoder.of(f"{TOKENIZERS}/{WORD_TOKENIZER}")
    texts = [*TEXTS, "a\x01b \x00", "<|endoftext|> İΣς", "it's they'll ²½ ªµ"]
    for text, ids in zip(texts, encoder.encode(pa.array(texts))):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(docs):
    pieces = packing.document_pieces(docs, f"{TOKENIZERS}/{WORD_TOKENIZER}", capacity=512)
    rows = sorted(packing.pack(pieces, 512).collect(), key=lambda r: (r.sequence_id, r.offset))
    filled = defaultdict(int)
    for r in rows:
        assert r.offset == filled[r.sequence_id] and len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 512 and {r.doc_id for r in rows} == set(range(len(TEXTS)))


def test_packing_plan_places_every_piece():
    counts = {n: random.Random(n).randrange(0, 50) for n in range(1, 101)}
    plan = packing.plan_sequences(counts, 100)
    filled = defaultdict(list)
    for k, (length, number, sequence, offset) in enumerate(plan):
        end = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else counts[length]
        for i in range(end - number):
            filled[sequence + i].append((offset, length))
    for items in filled.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= 100
    assert sum(map(len, filled.values())) == sum(counts.values())
    assert len(filled) <= 1.03 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_wavelet_matrix_answers_like_the_plain_sequence():
    ids = np.random.default_rng(0).integers(0, 300, 5000)
    matrix = token_store.WaveletMatrix.frombytes(token_store.WaveletMatrix.of(ids, 9).tobytes(), 9, len(ids))
    assert (matrix.all() == ids).all()
    for i in (0, 7, 8, 511, 512, 4999):
        assert matrix[i] == ids[i] and matrix.count(int(ids[i]), i) == (ids[:i] == ids[i]).sum()
    at = np.flatnonzero(ids == 17)
    assert [matrix.find(17, k) for k in range(len(at))] == at.tolist() and matrix.count(299) == (ids == 299).sum()


def test_stored_tokens_come_back(spark, docs):
    path = scratch_dir(spark, "test-tokens")
    token_store.write_tokens(docs, path, f"{TOKENIZERS}/{WORD_TOKENIZER}")
    encoder, start = WordEncoder.of(f"{TOKENIZERS}/{WORD_TOKENIZER}"), 0
    for r, ids in zip(sorted(token_store.read_tokens(spark, path).collect()), encoder.encode(pa.array(TEXTS))):
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == [*ids.tolist(), 1]
        start += r.n_tokens


def test_long_texts_encode_as_in_one_piece(spark):
    ranks = f"{TOKENIZERS}/{byte_bpe.RANKS}"
    texts = [*TEXTS, "  \n\n x\n\n" * 900, "ab " * 4000, "it's. " * 900 + "b" * 3000 + " c" * 2000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoding = byte_bpe._encoding(ranks)[0]
    for r in byte_bpe.digests(byte_bpe.encode_documents(rows, ranks, window=1000, overlap=100), ranks).collect():
        text = texts[r.doc_id] or ""
        ids = encoding.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_lines_return_when_their_first_document_goes(spark, docs):
    index = line_index.LineIndex(spark, scratch_dir(spark, "test-lines"))
    index.insert(docs.where("doc_id <> 13"))
    assert {r.doc_id: r.text for r in index.clean(docs.where("doc_id = 12")).collect()}[12] == TEXTS[12]
    index.insert(docs.where("doc_id = 13"))
    assert index.clean(docs.where("doc_id = 13")).first().text == "own words here 2"
    index.delete(spark.createDataFrame([(12,)], "doc_id long"))
    kept = index.clean(docs.where("doc_id = 13")).first()
    assert (kept.text, kept.n_lines, kept.n_dropped) == (TEXTS[13], 2, 0)


def test_cuckoo_filter_forgets():
    values = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    members = line_index.CuckooFilter.of(values)
    assert members.holds(values).all()
    for x in values[:2500].tolist():
        members.remove(x)
    assert members.holds(values[2500:]).all() and members.holds(values[:2500]).mean() < 0.01


@pytest.mark.parametrize("shard_lines", [200, 100_000])
def test_line_index_grows_and_forgets_like_a_count_of_holders(spark, shard_lines):
    # Small shards are dealt anew as the log grows; the single large one fills up and is built anew.
    held = {i: [f"a line of text {(i * 37 + j * j) % 700}" for j in range(60)] for i in range(60)}
    held[60] = held[61] = ["a line that just two documents hold"]

    def rows(ids):
        return spark.createDataFrame([(i, "\n".join(held[i])) for i in ids], "doc_id long, text string")

    index, now = line_index.LineIndex(spark, scratch_dir(spark, "test-growth"), shard_lines=shard_lines), set()
    for new, gone in ((range(4), []), (range(4, 62), []), ([], [0, 1, 2, 3, 60, *range(10, 50)])):
        if new:
            index.insert(rows(new))
        if gone:
            index.delete(spark.createDataFrame([(i,) for i in gone], "doc_id long"))
        now = (now | set(new)) - set(gone)
        first = {}
        for i in sorted(now):
            for line in held[i]:
                first.setdefault(line, i)
        found = {r.doc_id: r.text for r in index.clean(rows(sorted(now))).collect()}
        assert found == {i: "\n".join(x for x in held[i] if first[x] == i) for i in now}


@pytest.fixture(scope="module")
def vectors(spark):
    random_ = np.random.default_rng(2)
    near = random_.normal(size=(300, 16))
    near[100:200] = near[:100] + 0.08 * random_.normal(size=(100, 16))
    near[200:220] = near[0]
    rows = [(i, x.astype(np.float32).tolist(), i) for i, x in enumerate(near)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id int"), np.array([r[1] for r in rows[:300]], np.float64)


def test_similar_vectors_match_all_pairs(vectors):
    rows, values = vectors
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95) & ~np.eye(300, dtype=bool)
    found = {r.vec_id: r for r in embedding_dups.similar_vectors(rows).collect()}
    assert [found[i].n_links for i in range(304)] == [*links.sum(1), 0, 0, 0, 0]
    assert all(found[i].component_id <= found[j].component_id for i, j in zip(*np.nonzero(links))) and found[303].kept


def test_nearest_vectors_are_found(vectors):
    rows, values = vectors
    found = defaultdict(list)
    for r in sorted(neighbours.nearest_vectors(rows, F.col("vec_id") % 10 == 0).collect()):
        found[r.query_id].append(r.vec_id)
    hits = 0
    for i in range(0, 300, 10):
        distance = ((values - values[i]) ** 2).sum(1)
        distance[i] = np.inf
        hits += len(set(np.lexsort((np.arange(300), distance))[:10]) & set(found[i]))
    assert hits >= 0.9 * 300 and len(found) == 30


def test_secrets_and_redaction(spark):
    # Made up for the test: none of these is a real credential.
    odd = "aZ3kP9xQ7mB2vT8nL4wR6yD1sF5gH0jC"
    texts = ["my password: hunter2hunter2 ok", 'secret=token: abcdefgh é API-KEY="x"', f"k {odd} z \x01", "AKIA" + "Q" * 16 + " " + "0f" * 12, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(rows).withColumn("clean", secrets.redact(F.col("text"), F.col("secrets"))).orderBy("doc_id").collect()
    assert [[(secrets.KINDS[k], a, b) for a, k, b in r.secrets] for r in found] == [[("assign", 3, 27)], [], [("random", 2, 34)], [("access", 0, 20), ("hex", 21, 45)], [], []]
    assert [r.clean for r in found] == ["my [assign] ok", texts[1], "k [random] z \x01", "[access] [hex]", None, ""]


def test_random_letters_are_secrets_and_long_words_are_not(spark):
    # Made up for the test: not a real credential.
    key = "gUuKIgZLTaEjpXycHfKgQylbvhbhRESsLtZfcXKG"
    texts = [f"k {key} z", "getElementsByClassNameAndId", "internationalization-and-localization", "usr/share/applications/default"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(rows).orderBy("doc_id").collect()
    assert [[(secrets.KINDS[k], a, b) for a, k, b in r.secrets] for r in found] == [[("random", 2, 42)], [], [], []]


def test_quality_on_held_out_documents(spark):
    good = [(i, prose(i, 60), 1) for i in range(400)]
    bad = [(i, "BUY NOW!!! " * 30 + prose(i, 5), 0) for i in range(400, 500)]
    rows = spark.createDataFrame([*good, *bad, (500, None, None), (501, "", None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(rows, rows)
    out = quality.score_quality(rows, model).withColumn("held_out", quality.held_out("doc_id")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in out)
    assert np.mean([(r.score >= quality.ACCEPTED) == r.quality for r in out if r.held_out and r.quality is not None]) > 0.95
    # Without a good document the share of good labels is every score; without labels nothing is dropped.
    for labels, score in ((rows.limit(0), 1.0), (rows.where("quality = 0"), 0.0)):
        assert {r.score for r in quality.score_quality(rows, quality.fit_quality(rows, labels)).collect()} == {score}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "response", "http://A.org:80", "2024-01-01", 200, {"etag": "a", "date": "1", "content-type": "t"}), (2, "response", "http://a.org/", "2024-01-03", 200, {"etag": "b"}),
            (3, "revisit", "http://a.org/#x", "2024-01-02", 304, {"etag": "W/a", "date": "2", "content-type": "no"}), (4, "revisit", "http://a.org/", "2024-01-04", 304, {"etag": "a"}),
            (5, "revisit", "http://b.org/", "2024-01-04", 304, None), (6, "revisit", None, "2024-01-04", 304, {}), (7, "response", "http://a.org/", "2024-01-03", 404, {})]
    records = spark.createDataFrame(rows, "record_id long, kind string, url string, captured_at string, status int, headers map<string,string>").withColumn("captured_at", F.to_timestamp("captured_at"))
    found = {r.record_id: (r.outcome, r.refers_to, r.headers) for r in revisits.resolve_revisits(records).collect()}
    assert found[3] == ("resolved", 1, {"etag": "W/a", "date": "2", "content-type": "t"})
    assert [found[k][:2] for k in (4, 5, 6)] == [("changed", None), ("missing", None), ("missing", None)]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rows = [(i, prose(i, 60), "en", "s", 1) for i in range(200)] + [(200, prose(1, 60) + " x", "en", "s", 1)] + [(i, "BUY NOW!!! " * 30 + prose(i, 3), "en", "s", 1) for i in range(201, 260)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "cast(doc_id <= 200 as int) quality", "0 toxic").write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == set(range(200))
