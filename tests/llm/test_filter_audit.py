"""The filter audit against applying the filters one by one."""

import re
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeshow.llm import filter_audit
from lakeshow.llm.scratch import save, small_batches


def audit(docs, labels):
    """Every row of the audit, by walking through all documents for each order."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, (_, text, _) in enumerate(docs)}
    first, failed = {}, []
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for i, (doc_id, text, _) in enumerate(docs):
        text, w = text or "", words[i]
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": doc_id > first[text]}
        failed.append({f for f, x in fails.items() if x})
    rows, shapley = {}, {}
    for part in {lang or "" for _, _, lang in docs}:
        own = [(d[0], f) for d, f in zip(docs, failed) if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                out = [x for x in left if name in x[1]]
                kept = [x for x in left if name not in x[1]]
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i, _ in out) for k in (0, 1))
                rows[part, "".join(order), step] = [len(kept), len(out), sum(name in f for _, f in own) - len(out), sum(f == {name} for _, f in own), good, toxic]
                shapley[part, name] = shapley.get((part, name), 0) + len(out)
                left = kept
    return {(p, o, s): (*x, shapley[p, o[s - 1]]) for (p, o, s), x in rows.items()}


def test_audit_matches_filters_applied_one_by_one(spark):
    texts = [None, "", " \n", "Some words & more", "many " * 300, "w\x1cv é" * 50, "A" * 90_000, *(" ".join(f"w{i * k % 500}" for i in range(150 + 20 * k)) for k in range(12))]
    docs = [(i, x, ["en", None, "", "de"][i % 4]) for i, x in enumerate(texts * 3)] + [(7, texts[7], "en"), (7, texts[7], "en"), (3, texts[3], "de")]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 50, 3)}
    rows = spark.createDataFrame([(*d, "clash", 0) for d in docs], "doc_id long, text string, lang string, part string, n_words int")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(3, None, None)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.filter_counts(rows, marks)).collect()
    assert len(found) == 3 * 600 and {tuple(r)[:3]: tuple(r)[3:] for r in found} == audit(docs, labels)
    assert filter_audit.audit_orders(filter_audit.filter_counts(rows.limit(0), marks)).count() == 0


def test_long_texts_are_counted_in_pieces(spark):
    """Texts of several shards, whose words recur in all of them, and one word longer than a shard."""
    numbers = np.random.default_rng(1).integers(0, 900_000, 1_300_000).astype(str)
    texts = ["short & sweet", " ".join(numbers), "x" * (filter_audit.SHARD + 50) + " end", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string").coalesce(1)
    about = F.struct("row", F.col("row").alias("doc_id"), F.lit("").alias("part"), F.lit("").alias("print"))
    found = {r.about.row: tuple(r)[1:] for r in filter_audit.text_counts(rows.select(about.alias("about"), "text")).collect()}
    assert found == {0: (13, 0, 1, 3, 3), 1: (len(texts[1]), 0, 0, len(numbers), len(set(numbers.tolist()))), 2: (len(texts[2]), 0, 0, 2, 2), 3: (0, 0, 0, 0, 0)}


def test_tasks_hold_few_shards_at_once(spark):
    """Rows of several megabytes must not wait for a hundred others before they are written."""
    saved = save(spark.range(7, numPartitions=1).withColumn("text", F.lit("x")), "wide", group_rows=2)
    files = [pq.ParquetFile(f.removeprefix("file:").replace("///", "/")).metadata for f in saved.inputFiles()]
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) == 2 and saved.count() == 7


def test_small_batches_share_a_shard(spark):
    """However few texts arrive at once, a word gets one entry for each shard's worth of text."""
    about = F.struct(F.col("id").alias("row"), F.col("id").alias("doc_id"), F.lit("").alias("part"), F.lit("").alias("print"))
    texts = spark.range(1900, numPartitions=1).select(about.alias("about"), F.repeat(F.lit("word "), 800).alias("text"))
    with small_batches(spark):
        shards = texts.mapInArrow(filter_audit._shards, filter_audit.SHARDS).select(F.size("rows"), "words").collect()
    assert [tuple(x) for x in shards] == [(1900, ["word"])]
