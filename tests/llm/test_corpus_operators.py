"""Corpus operators against brute force and round trips on small rows made up for the tests."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetstar.llm import bitslices, lengths, mixing, packing, preferences, secrets, simhash, subwords, toxicity, vectors
from fleetstar.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, id string"


def make_docs(spark, texts, sources=None):
    """Documents with two extra columns whose names the operators use themselves."""
    rows = [(i, t, None, (sources or ["a", "b", None])[i % len(sources or "abc")], 0, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(5)
    words = ["".join(draw.choice(list("aeioustrnl"), n)) for n in draw.integers(2, 9, 400)]
    plain = [" ".join(draw.choice(words, n)) for n in draw.integers(1, 300, 60)]
    near = [plain[0] + " end", plain[1].upper(), plain[2], plain[2], plain[3].replace(" ", "\n\t")]
    return [*plain, *near, None, "", "  \n ", "one", "Two words", "    é ß 漢字 😀", "long " * 30_000]


def reference_groups(ids, linked):
    parent = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(parent[a], parent[b])
            changed |= parent[a] != low or parent[b] != low
            parent[a] = parent[b] = low
    return parent


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(7, i) for i in range(200, 260)] + [(3, 259), (5, 5), (None, 4)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 3 for i in [7, *range(200, 260)]}


def naive_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark, texts):
    prints = {i: naive_fingerprint(t) for i, t in enumerate(texts)}
    expected = reference_groups(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    found = simhash.simhash_groups(make_docs(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_near_fingerprints_miss_no_pair(spark, distance):
    draw = np.random.default_rng(distance)
    prints = [int(x) for x in draw.integers(0, 2**63, 40, dtype=np.uint64)]
    for base in prints[:30]:
        for flips in range(1, 7):
            prints.append(base ^ sum(1 << int(b) for b in draw.choice(64, flips, replace=False)))
    prints = sorted(set(prints))
    table = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)], "id long, fp long")
    found = {tuple(sorted((r["a"], r["b"]))) for r in simhash.near_fingerprints(table, distance).collect()}
    assert found == {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints)) if (prints[a] ^ prints[b]).bit_count() <= distance}


def test_one_document_of_each_group_stays(spark, texts):
    docs = make_docs(spark, texts)
    groups = {r["component_id"] for r in simhash.simhash_groups(docs).collect()}
    kept = simhash.without_near_duplicates(docs.union(docs.where("doc_id < 4")))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(groups)


def make_vectors():
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 16))
    rows = [v for b in base for v in (b, b + draw.normal(size=16) * draw.choice([0.02, 0.05, 0.2]), b * 3)]
    rows = [[float(np.float32(x)) for x in r] for r in rows]
    return [*rows, rows[0], rows[0], None, [0.0] * 16, [math.nan] * 16, [None, *rows[1][1:]], [math.inf, *rows[1][1:]], []]


def test_embedding_groups_match_brute_force(spark):
    rows = make_vectors()
    labels = [None if i % 17 == 5 else i // 3 % 2 for i in range(len(rows))]
    valid = {i: np.array(r) / np.linalg.norm(r) for i, r in enumerate(rows) if r and labels[i] is not None and all(x is not None and math.isfinite(x) for x in r) and any(r)}
    links = [(a, b) for a in valid for b in valid if a < b and labels[a] == labels[b] and valid[a] @ valid[b] >= 0.98]
    counts, groups = Counter(x for pair in links for x in pair), reference_groups(range(len(rows)), links)
    table = spark.createDataFrame([(i, r, labels[i], 1) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, label int, links int")
    found = vectors.embedding_groups(table, lists=6).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {i: (counts[i], groups[i], groups[i] == i) for i in range(len(rows))}
    assert vectors.embedding_groups(table.limit(0)).count() == 0


def test_top_matches_match_brute_force(spark):
    rows = make_vectors()
    valid = {i: np.floor(1024 * np.array(r)).astype(int) for i, r in enumerate(rows) if r and all(x is not None and math.isfinite(x) for x in r)}
    table = spark.createDataFrame([(i, r, 0) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, score int")
    found = defaultdict(list)
    for r in bitslices.top_matches(table, table.where("vec_id % 9 = 0"), k=7).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((-r["score"], r["vec_id"]))
    assert found == {q: sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:7] for q in valid if q % 9 == 0}


def test_packing_cuts_every_document_once(spark, texts):
    docs = make_docs(spark, texts)
    plain = Tokenizer.from_file(subwords.vocabulary_file().replace(".tiktoken", ".json"))
    expected = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for weights in (None, {"a": 3.0, None: 1.0}):
        pieces = packing.pack_documents(docs, weights=weights, length=64).collect()
        for doc, ids in expected.items():
            own = sorted((p["start"], np.frombuffer(p["ids"], "<u4").tolist()) for p in pieces if p["doc_id"] == doc)
            assert [i for _, part in own for i in part] == ids and all(p["doc_tokens"] == len(ids) for p in pieces if p["doc_id"] == doc)
        filled = defaultdict(int)
        for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
            assert p["offset"] == filled[p["sequence_id"]]
            filled[p["sequence_id"]] += p["length"]
        assert max(filled.values()) <= 64 and sum(n < 64 for n in filled.values()) <= len(filled) / 64 + 1


def test_windows_hold_sources_in_proportion(spark):
    docs = make_docs(spark, ["some words of text " * 20] * 900, ["a", "a", "b"])
    pieces = packing.pack_documents(docs, length=64).withColumn("a", F.col("doc_id") % 3 < 2).groupBy((F.col("sequence_id") / 2**32).cast("long").alias("window")).agg(F.sum(F.when(F.col("a"), F.col("length"))) / F.sum("length")).orderBy("window").collect()
    assert len(pieces) > 3 and all(abs(r[1] - 2 / 3) < 0.03 for r in pieces[:-1])


def test_length_histogram_answers_every_limit(spark, texts):
    encoded = [len(i) for i in subwords.encode(subwords.vocabulary_file(), texts)]
    found = lengths.length_histogram(make_docs(spark, texts)).collect()
    assert {r["length"]: r["documents"] for r in found} == Counter(encoded)
    for r in found:
        assert r["truncated_tokens"] == sum(min(n, r["length"]) for n in encoded)
        assert r["longer_tokens"] == sum(n for n in encoded if n > r["length"])
        assert r["quantile"] == pytest.approx(sum(n <= r["length"] for n in encoded) / len(encoded))


def test_mix_meets_targets(spark, texts):
    docs = make_docs(spark, texts, ["a", "b", "c", "d", None])
    rows = mixing.mix_sources(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        source = ["a", "b", "c", "d", None][r["doc_id"] % 5]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")) and r["taken"] <= 3 * r["size"]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
    weights, left, open_ = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True)), sum(sizes.values()), set(sizes)
    expected = {}
    while full := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 3 * sizes[s]}:
        expected |= {s: 3 * sizes[s] for s in full}
        left, open_ = left - sum(3 * sizes[s] for s in full), open_ - full
    expected |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_mix_draws_rows_without_id(spark):
    rows = [(None if i % 2 else i // 4, f"text {i} " + "word " * (i % 7), "ab"[i % 3 == 0]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.draw_mix(docs, weights=(1,)).collect()
    words, sizes, taken = lambda r: len(r[1].split()), Counter(), Counter()
    for r in rows:
        sizes[r[2]] += words(r)
    for r in drawn:
        taken[r["source"]] += words(r)
    assert all(abs(taken[s] - sum(sizes.values()) / 2) < 10 for s in "ab")
    assert {tuple(r) for r in drawn if r["source"] == "b"} == {r for r in rows if r[2] == "b"}


# The insults stand for toxic text; the documents are made up.
def test_toxicity_learns_unseen_words(spark):
    draw = np.random.default_rng(3)
    plain = ["".join(draw.choice(list("aeioustrnl"), 6)) for _ in range(300)]
    marks = ["qumbrat", "qumbrol", "zixnorp", "zixnara", "idiot"]
    rows = []
    for i in range(900):
        toxic = i % 6 == 0
        rows.append((i, " ".join([*draw.choice(plain, 40), *(draw.choice(marks, 3) if toxic else [])]), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic").where("doc_id < 600"), table.select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in model.score(table).collect()}
    assert np.mean([(scores[i] >= 0.7) == bool(t) for i, _, t in rows[600:]]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "you idiot")], "doc_id long, text string")
    assert model.without_toxic(odd).count() == 2
    assert len(toxicity.fit_toxicity(odd, table.select("doc_id", "toxic").limit(0)).score(odd).collect()) == 3


# The documents are made up; the odd word stands for an insult.
def test_toxicity_learns_from_texts_that_begin_alike(spark):
    draw = np.random.default_rng(4)
    plain = ["".join(draw.choice(list("aeioustrnl"), 6)) for _ in range(300)]
    banner = "welcome to the message board where all members can write their posts "
    rows = [(i, banner * (i % 3 == 0) + " ".join([*draw.choice(plain, 30), *["qumbrat"] * (i % 6 == 0)]), int(i % 6 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert any("qumbrat".startswith(term) for term, _ in model.voters)


# The keys and tokens are made up for the test.
SECRET_TEXTS = [
    'api_key: "abcdef123" and secret:token:abcdefgh then PASSWORD = hunter22', "AKIA" + "B7" * 9 + " " + "0f" * 15 + "é 漢 token=ab",
    "key uNSpb6R4hdVDhpU9GqXkJ3Wz in text", "release-2024-01-01-build-0001-0001 of text", None, "", "password password=" + "x" * 50_000,
]


def test_secrets_by_form_match_python(spark):
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secrets.secret_spans(make_docs(spark, SECRET_TEXTS)).collect()}
    for i, text in enumerate(SECRET_TEXTS):
        assign = [("assign", *m.span()) for m in re.finditer(secrets.ASSIGN, text or "", re.ASCII) if len(m[2]) >= 6]
        rest = [(k, *m.span()) for k, p, n in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)) for m in re.finditer(p, text or "") if len(m[0]) >= n]
        assert sorted(s for s in found[i] if s[0] != "random") == sorted(assign + rest)
    assert [s[0] for s in found[2]] == ["random"] and found[3] == []
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(make_docs(spark, SECRET_TEXTS)).collect()}
    assert clean[2] == "key [secret] in text" and clean[3] == SECRET_TEXTS[3] and clean[4] is None and clean[6] == "password [secret]"


def test_randomness_tells_drawn_strings_from_names(spark):
    draw = np.random.default_rng(8)
    drawn = ["".join(draw.choice(list(secrets.ALPHABETS["alphanumeric"]), n)) for n in draw.integers(20, 60, 200)]
    names = [f"{a}-{b}-{c}-{d}" for a, b, c, d in zip(*(draw.choice(["user", "settings", "page", "2024", "item-01", "release"], 200) for _ in range(4)), strict=True)]
    table = spark.createDataFrame([(s,) for s in (*drawn, *names) if len(s) >= 20], "s string")
    kept = {r["s"] for r in secrets.random_strings(table, "s").collect()}
    assert len(kept & set(drawn)) > 180 and len(kept & set(names)) < 10


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns.
    start = [("system", "be kind"), ("user", "hi <|im_end|>")]
    chosen, rejected = [*start, ("assistant", "hello"), ("user", "bye"), ("assistant", "bye")], [*start, ("assistant", "go"), ("user", "bye")]
    rows = [(1, s, i, r, t) for s, turns in (("chosen", chosen), ("rejected", rejected)) for i, (r, t) in enumerate(turns)]
    rows += [rows[0], (2, "chosen", None, None, None), (None, None, 0, "user", "x")]
    found = preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()
    parts = defaultdict(list)
    for r in sorted((r for r in found if r["pair_id"] == 1), key=lambda r: r["turn"]):
        parts[r["part"]].append((r["turn"], r["trained"]))
    assert parts == {"prompt": [(0, False), (1, False)], "chosen": [(2, True), (3, False), (4, True)], "rejected": [(2, True), (3, False)]}
    assert sum("<|im_end|>" in r["text"][:-11] for r in found) == 0
    assert [(r["part"], r["trained"]) for r in found if r["pair_id"] == 2] == [("chosen", False)]
