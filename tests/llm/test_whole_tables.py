"""Rows that are easily lost: other widths, odd column names, and every stage of the pipeline on an odd table."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from fleetstar.llm import mixing, packing, secrets, vectors

#: Names that the operators might use themselves.
EXTRA = ["_row", "_finish", "_spans", "_digest", "doc", "row", "spans", "digest", "finish", "taken", "size", "id", "tokens", "with.dot"]
#: Made up for the test.
SECRET = "password = hunter2hunter2"


def odd_documents(spark, count=120):
    """Nulls in every column, empty and long texts, repeated rows and extra columns."""
    words = [f"word{i}" for i in range(300)]
    draw = np.random.default_rng(3)
    rows = []
    for i in range(count):
        text = " ".join(draw.choice(words, 5 + i % 60))
        text = {3: None, 4: "", 5: " \n", 6: f"{text} {SECRET}", 7: text * 200}.get(i, text)
        rows.append((None if i % 40 == 9 else i, text, None if i % 11 == 0 else "abc"[i % 3], "en", len(text or "")))
    rows.append(rows[20])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    return docs.select("*", *[F.lit(name).alias(name) for name in EXTRA])


def test_vectors_of_each_width_match_brute_force(spark):
    draw = np.random.default_rng(5)
    rows = []
    for i in range(300):
        width = (8, 8, 12, 3)[i % 4]
        near = [v for _, v, _ in rows if v and len(v) == width]
        vector = np.array(near[draw.integers(len(near))]) + draw.normal(size=width) * 0.05 if near and i % 3 else draw.normal(size=width)
        rows.append((i, [float(x) for x in vector.astype(np.float32)], i % 2))
    expected = Counter({i: 0 for i, _, _ in rows})
    for i, v, a in rows:
        for j, w, b in rows[:i]:
            if len(v) == len(w) and a == b and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                expected[i] += 1
                expected[j] += 1
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = vectors.embedding_groups(table, lists=5).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == dict(expected) and sum(expected.values()) > 50


def test_mix_is_one_order_cut_at_the_total(spark):
    """Against a scheduler that sends one word at a time."""
    rows = [(i, "w " * (1 + i * 7 % 13), "abcd"[min(i % 7, 3)]) for i in range(90)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    source, size = {i: s for i, _, s in rows}, {r["doc_id"]: r["size"] for r in found}
    target = {source[r["doc_id"]]: r["target"] for r in found}
    queues = {s: [r["doc_id"] for r in sorted(found, key=lambda r: r["finish"]) if source[r["doc_id"]] == s] for s in target}
    words = {s: [i for i in ids * 3 for _ in range(size[i])] for s, ids in queues.items()}
    order = sorted(((n + 1) / target[s], s, i) for s, sent in words.items() for n, i in enumerate(sent))
    taken = Counter(i for _, _, i in order[: sum(size.values())])
    # Words that finish close to the cut may fall on either side of it.
    for s in target:
        assert abs(sum(taken[i] for i in queues[s]) - sum(r["taken"] for r in found if source[r["doc_id"]] == s)) <= len(target)
    assert sum(r["taken"] for r in found) == sum(size.values())
    assert sum(abs(taken[r["doc_id"]] - r["taken"]) for r in found) <= 2 * len(target)


def test_columns_of_any_name_stay(spark):
    docs = odd_documents(spark)
    for result in (mixing.draw_mix(docs), secrets.redact_secrets(docs)):
        assert result.columns == docs.columns
        for row in result.collect():
            assert list(row)[5:] == EXTRA


def test_pipeline_takes_odd_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    docs.select(F.col("doc_id"), F.lit(0).alias("toxic")).where("doc_id is not null").dropDuplicates().write.parquet(f"{tmp_path}/labels.parquet")
    for table in (docs, docs.limit(0)):
        result, clean = table, 0
        for name, stage in corpus_pipeline.STAGES:
            result = mixing.stored(stage(spark, result, str(tmp_path)), "stage")
            if name != "packing":
                assert result.columns == table.columns
            if name == "secrets":
                clean = result.where(F.col("text").contains(SECRET[-12:])).count()
        assert clean == 0 and result.isEmpty() == table.isEmpty()


def test_digests_of_documents_match_python(spark, tmp_path):
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in secrets.document_secrets(spark, str(tmp_path)).collect():
        spans = [f"assign:{m.start()}:{m.end()}" for m in re.finditer(r"password = \w+", texts[r["doc_id"]])]
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    pieces = {(r["doc_id"], r["start"]): r["ids"] for r in packing.pack_documents(docs).collect()}
    found = packing.packed_documents(spark, str(tmp_path)).collect()
    assert {(r["doc_id"], r["start"]): r["ids_crc32"] for r in found} == {k: zlib.crc32(v) for k, v in pieces.items()}


def test_more_vectors_get_more_lists_and_keep_their_links(spark, monkeypatch):
    draw = np.random.default_rng(5)
    rows = draw.normal(size=(900, 8))
    rows[600:] = rows[:300] + draw.normal(size=(300, 8)) * 0.05
    fitted, fit = [], vectors.Quantiser.fit
    monkeypatch.setattr(vectors, "LIST_SIZE", 10)
    monkeypatch.setattr(vectors.Quantiser, "fit", lambda sample, lists: fitted.append(lists) or fit(sample, lists))
    table = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r["n_links"] for r in vectors.embedding_groups(table).collect()}
    exact = vectors.unit(rows.astype(np.float32))
    near = exact @ exact.T >= 0.98
    assert fitted == [90]
    assert found == {i: int(near[i].sum()) - 1 for i in range(len(rows))}
