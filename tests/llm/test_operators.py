"""The corpus operators against brute-force versions on small rows, among
them nulls, empty and long texts, ties, repeated rows and extra columns whose
names the operators use themselves. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridiron.llm import (line_dedup, mixing, packing, quality, sharding, simhash, surrogates,
                          token_store, vector_links, web_archive)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, start long, shard int, n long"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["oak", "Elm", "ash,", "fir.", "été", "木", "#5", "yew's", "a<b", "x" * 30]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    made += ["\n".join(draw.choices(made[:5], k=9)) for _ in range(20)]
    return [None, "", " \t\n ", made[0], made[0], " ".join(draw.choices(words, k=9000)), *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], 7, 8, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "a", 7, 8, 9)], SCHEMA).repartition(3).cache()


def _ids(name, text, end):
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return np.array([*vocabulary.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_packing_places_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.packed(docs, path, capacity=128).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = _ids("byte_bpe_50k.json", text, 0)
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes()
        assert {r.doc_tokens for r in own} == {len(ids)}
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 128


def test_token_store_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shards = token_store.write_shards(docs, path, end_id=2)
    found = {r.doc_id: r for r in token_store.read_documents(docs.select("doc_id"), shards).collect()}
    start = found[None].n_tokens
    for i, text in enumerate(texts):
        ids = _ids("word_bpe_49k.json", text, 2)
        assert (found[i].start, bytes(found[i].ids)) == (start, ids.tobytes())
        start += len(ids)
    unknown = docs.sparkSession.range(10_000, 10_050).withColumnRenamed("id", "doc_id")
    assert token_store.read_documents(unknown, shards).count() == 0


def test_key_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype("<u8")
    assert sorted(token_store.KeyIndex.of(keys).slots(keys)) == list(range(5000))


def test_simhash_components(docs, texts):
    def brute(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [brute(t) for t in texts]
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == component


def test_simhash_links_in_crowded_cells(spark):
    """One cell of many near values, dealt into parts, stays one component."""
    draw = random.Random(5)
    base = draw.getrandbits(63)
    values = {base ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(40)}
    values |= {draw.getrandbits(63) for _ in range(500)}
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), cell_rows=50).collect()
    root = {v: v for v in values}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for u, v in edges:
        assert (u ^ v).bit_count() <= 40
        root[find(u)] = find(v)
    assert len({find(v) for v in values}) == 501


def test_line_dedup_keeps_first_passages(docs, texts):
    rows = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    seen, whole_lines = set(), 0
    for i, text in enumerate(texts):
        lines, words = (text or "").split("\n"), WORDS.findall(text or "")
        filled = [k for k, line in enumerate(lines) if line.strip()]
        ends = np.cumsum([len(WORDS.findall(line)) for line in lines])
        gone_lines, gone = set(), set()
        for a, b, c in zip(filled, filled[1:], filled[2:]):
            passage = (lines[a], lines[b], lines[c])
            if passage in seen:
                gone_lines |= set(range(a, c + 1))
                gone |= set(range(ends[a] - len(WORDS.findall(lines[a])), ends[c]))
            seen.add(passage)
        by_lines = len(gone)
        hashes = [(xxhash.xxh64_intdigest(w.encode(), 42) + (1 << 63)) % (1 << 64) for w in words]
        starts = {min(range(k, k + 16), key=hashes.__getitem__) for k in range(len(words) - 49)}
        for start, stop in [*((k, k + 35) for k in sorted(starts)), (0, len(words))]:
            run = (stop - start == len(words), *words[start:stop])
            gone |= set(range(start, stop)) if run in seen else set()
            seen.add(run)
        assert WORDS.findall(rows[i] or "") == [w for k, w in enumerate(words) if k not in gone]
        if len(gone) == by_lines:
            whole_lines += by_lines > 0
            assert rows[i] == (None if text is None else "\n".join(
                x for k, x in enumerate(lines) if k not in gone_lines))
    assert whole_lines


def test_line_dedup_finds_passages_within_lines(spark):
    passage, *own = (" ".join(f"{name}{k}" for k in range(n)) for name, n in (("p", 50), ("a", 9), ("b", 20), ("c", 7)))
    made = [f"{own[0]} {passage}", f"{own[1]} {passage} {own[2]}\nend", "a short line", "a short line", "a short\nend"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    rows = line_dedup.without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [rows[k].text for k in (0, 2, 3, 4)] == [made[0], made[2], "", made[4]]
    left = rows[1].text
    assert left.startswith(own[1]) and left.endswith(f"{own[2]}\nend") and len(left.split()) <= 28 + 15
    assert [r.lines_removed for r in rows] == [0, 1, 0, 1, 0]


def test_statistics_and_learned_rules(spark, docs, texts):
    rows = {r.doc_id: r for r in quality.with_statistics(docs, ["doc_id"]).collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} \
            if len(words) < 1000 else None
        lines = [x for x in (text or "").split("\n") if x.strip()]
        got = rows[i]
        assert (got.n_words, got.word_chars) == (len(words), sum(map(len, words)))
        assert got.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got.n_dup_lines == len(lines) - len(set(lines))
        assert again is None or got.n_repeat_words == len(again)
    known = spark.range(3000).select("id", (F.col("id") % 10).cast("double").alias("x"),
                                     F.rand(1).alias("noise")).withColumn("ok", (F.col("x") < 8).cast("int"))
    rules = quality.learn(known, ["x", "noise"], "id", "ok")
    wrong = known.where(quality.verdict(rules).isNull() != (F.col("ok") == 1)).count()
    assert rules and wrong == 0
    assert quality.learn(known.limit(0), ["x"], "id", "ok") == []


def test_mix_meets_targets(docs):
    # Without the one text that is larger than its source's target.
    items = docs.select("doc_id", "source", F.length(F.coalesce("text", F.lit(""))).alias("size")).where("size < 10000")
    rows = mixing.mix(items.union(items), ["doc_id"]).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(items.union(items).repartition(5), ["doc_id"]).collect()))
    taken, target, size = {}, {}, {}
    for r in rows:
        key = r.item.source
        taken[key] = taken.get(key, 0) + r.item["size"] * r.rows * r.copies
        target[key], size[key] = r.target, r.source_size
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for key in target:
        assert target[key] <= 3 * size[key] + 1e-6 and abs(taken[key] - target[key]) <= 100


def test_mix_meets_targets_of_large_sources(spark):
    """One document has a fifth of its source's target, the others are small."""
    rows = [(i, f"s{i % 3}", 20_000 if i == 0 else 150 + i * 37 % 101) for i in range(1500)]
    items = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for seed in (1, 2):
        taken = (mixing.mix(items, ["doc_id"], seed=seed).groupBy("item.source")
                 .agg(F.sum(F.col("item.size") * F.col("copies")).alias("taken"), F.max("target").alias("target")))
        # No choice of one more document comes nearer than half the smallest.
        assert max(abs(r.taken - r.target) for r in taken.collect()) <= 75


def test_documents_of_small_sources_are_taken_as_often_as_their_probability_says(spark):
    """In each source, one document has almost half of the words."""
    rows = [(100 * s + i, f"s{s:03d}", 1000 if i == 0 else 95 + (7 * s + 13 * i) % 11) for s in range(300) for i in range(12)]
    taken = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long"), ["doc_id"]).collect()
    open_ones = [r for r in taken if r.target < r.source_size]  # due with probability 1/2
    for large in (True, False):
        copies = [r.copies for r in open_ones if (r.item["size"] == 1000) == large]
        assert abs(sum(copies) / len(copies) - 0.5) < 0.1
    total = {}
    for r in taken:
        total[r.item.source] = total.get(r.item.source, -r.target) + r.item["size"] * r.copies
    assert max(map(abs, total.values())) <= 105  # never more than a small document


def test_shards_are_contiguous_and_balanced(docs):
    sized = docs.withColumn("bytes", F.octet_length("text"))
    rows = sorted(sharding.balanced_shards(sized, "doc_id", "bytes", 4).collect(),
                  key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for s in range(4):
        own = [r for r in rows if r.shard == s]
        assert [r.slot for r in own] == list(range(len(own)))
    assert len(rows) == docs.count()


def test_surrogates_are_consistent_and_distinct(spark):
    text = ("Write Anna Berger or anna.b@mail1.example.com, call +1 (415) 555-0101, from 10.1.2.3; "
            "token = \"0123456789abcdef\". Version 3.0 stays.")
    docs = spark.createDataFrame([(1, text), (2, text + " David"), (3, None), (4, "nothing"), (4, "nothing")],
                                 "doc_id long, text string")
    rows = surrogates.with_surrogates(docs, "key").orderBy("doc_id").collect()
    new = rows[0].text
    for entity in ("Anna", "Berger", "anna.b@", "555-0101", "10.1.2.3", "0123456789abcdef"):
        assert entity not in new
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}, from (\d+\.){3}\d+; token = \"[0-9a-f]{16}\"", new)
    assert re.match(r"Write (%s) [A-Z][a-z]{5} or" % "|".join(surrogates.GIVEN_NAMES["female"]), new)
    assert new.endswith("Version 3.0 stays.") and rows[1].text.startswith(new)
    assert [(r.text, r.entities_replaced) for r in rows[2:]] == [(None, 0), ("nothing", 0), ("nothing", 0)]


def test_secrets_are_found_after_keywords_of_any_case(spark):
    # These secrets are made up for the test.
    made = ['TOKEN = "9233A8ECF7C5B09F"', "API_KEY=abcd1234efgh", "Password: hunter2hunter2", "secret_key='Zx81Zx81Zx81'",
            '"accessToken": "q1w2e3r4t5"', "tokens were 12345678 in all"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    rows = surrogates.with_surrogates(docs, "key").orderBy("doc_id").collect()
    assert [r.entities_replaced for r in rows] == [1, 1, 1, 1, 1, 0]
    assert re.fullmatch('TOKEN = "[0-9A-F]{16}"', rows[0].text) and rows[0].text != made[0]
    assert rows[1].text.startswith("API_KEY=") and "abcd1234efgh" not in rows[1].text


def test_surnames_are_replaced_wherever_they_recur(spark):
    # These persons are made up for the test.
    docs = spark.createDataFrame([(1, "John Smith met Mary Jones. Smith left; Jones and Smithson will stay."),
                                  (2, "Will Smith stay? Smith")], "doc_id long, text string")
    first, second = surrogates.with_surrogates(docs, "key").orderBy("doc_id").collect()
    found = re.fullmatch(r"\w+ (\w+) met \w+ (\w+)\. (\w+) left; (\w+) and Smithson will stay\.", first.text)
    assert found[1] == found[3] != "Smith" and found[2] == found[4] != "Jones"
    assert "John" not in first.text and "Mary" not in first.text and first.entities_replaced == 4
    assert "Smith" not in second.text and second.entities_replaced == 2


def test_web_packages_round_trip(spark, monkeypatch):
    html = "<p>" + "é" * 80
    pages = spark.createDataFrame([(3, "http://a/b c", html), (1, None, html), (2, "u", "short"), (4, "u", None),
                                   (5, "u", "short"), (None, "u", html)], "page_id long, url string, html string")
    packages = web_archive.write_packages(web_archive.with_references(pages))
    rows = {r.page: r for r in web_archive.read_packages(packages).collect()}
    assert {k: (r.record_type, r.refers_to_page) for k, r in rows.items()} == {
        "1": ("response", None), "3": ("revisit", "1"), None: ("revisit", "1"), "2": ("response", None),
        "4": ("response", None), "5": ("response", None)}
    assert bytes(rows["1"].payload).decode() == html and rows["3"].payload_bytes == len(html.encode())
    assert (rows["1"].url, rows["2"].url) == (None, "u")
    assert all(r.record_id and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", r.date) for r in rows.values())


def test_directories_with_64_bit_offsets(tmp_path, monkeypatch):
    import zipfile

    from gridiron.llm import files
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    with zipfile.ZipFile(tmp_path / "x.zip", "w") as package:
        package.writestr("first", b"0123456789abcdef")
        package.writestr("second", b"more than ten bytes")
    with files.open_random(str(tmp_path / "x.zip")) as source:
        found = web_archive.members(source, source.size())
        data = [source.read_at(m.size, web_archive._data_start(source, m)) for m in found]
    assert data == [b"0123456789abcdef", b"more than ten bytes"]


def test_vector_links_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    rows = np.vstack([centres[draw.integers(0, 30, 500)] + draw.normal(size=(500, 16)) * 0.15,
                      draw.normal(size=(700, 16))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_links.near_duplicates(table).collect()}
    links = np.array([found[i].n_links for i in range(len(rows))])
    assert links.sum() >= 0.98 * (near.sum() - len(rows)) and (links <= near.sum(axis=1) - 1).all()
    for i, _ in odd:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_vector_audit_counts_every_search_the_same(monkeypatch):
    """Beams that lose the links of small groups widen, beside a large group."""
    draw, search = np.random.default_rng(4), vector_links.Graph._widening
    centres = np.vstack([np.repeat(draw.normal(size=(1, 32)), 300, 0), np.repeat(draw.normal(size=(100, 32)), 2, 0)])
    rows = centres + draw.normal(size=centres.shape) * 0.01
    graph = vector_links.Graph.of((rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32))

    def narrow(self, queries, start, least, width, widest):
        q, v = search(self, queries, start, least, width, widest)
        return (q[q < 300], v[q < 300]) if width == 32 else (q, v)
    monkeypatch.setattr(vector_links.Graph, "_widening", narrow)
    beam = graph.audited_beam(0.95)
    found, _ = graph.links(graph.vectors, 0.95, beam)
    assert (np.bincount(found, minlength=500)[300:] == 2).all()


def test_empty_tables(docs):
    none, path = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for out in (packing.packed(none, path), simhash.near_duplicates(none), line_dedup.without_repeated_lines(none),
                surrogates.with_surrogates(none, "key"), sharding.balanced_shards(none, "doc_id", "n", 4),
                mixing.mix(none.withColumn("size", F.lit(1)), ["doc_id"]),
                token_store.read_documents(none, token_store.write_shards(none, path, 0)),
                vector_links.near_duplicates(none.select(F.col("doc_id").alias("vec_id"),
                                                         F.array(F.lit(1.0)).alias("embedding")))):
        assert out.count() == 0
