"""Operators over small tables with odd rows, against brute force."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from fathomkit.llm import components, decontamination, packing, secret_scan, simhash, small_world, token_shards, vector_dedup, web_archive
from fathomkit.llm.encoding import TextEncoder
from fathomkit.llm.storage import saved
from fathomkit.session import new_work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, fingerprint string, component_id int"  # the last two clash with results
ODD_ROWS = [(5, "One two three four five six seven.", "en", "x", 1), (5, "One two three four five six seven.", "en", "x", 1),
            (3, None, None, None, None), (2, "", "en", "y", 2), (9, " \n ", None, "y", 2), (None, "no id here", "en", None, 3),
            (1, "long text " * 4000, "en", "z", 4), (7, "Ünï ½ é", "de", "z", 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD_ROWS, DOCS).repartition(3)


def _plain_components(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = list(range(100, 125))
    rng.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(7, n) for n in range(8, 60)] + [(1, 1), (3, 2), (2, 3), (2, 3)]
    links = spark.createDataFrame([*pairs, (None, 4)], "a long, b long")
    got = {r["node"]: r["component_id"] for r in components.connected_components(links).collect()}
    assert got == _plain_components({n for p in pairs for n in p}, pairs)
    assert components.connected_components(links.limit(0)).count() == 0


def test_token_shards_round_trip(spark, docs, monkeypatch):
    monkeypatch.setattr(token_shards, "BLOCK_DOCUMENTS", 2)
    folder = new_work_dir(spark, "shards")
    token_shards.write_token_shards(docs, folder, TOKENIZER, end_id=1)
    rows = token_shards.read_token_shards(spark, folder).orderBy("start").collect()
    encoder = TextEncoder(TOKENIZER)
    ids = encoder.encode
    want = sorted((r[:2] for r in ODD_ROWS), key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in rows] == [d for d, _ in want]
    assert [bytes(r["ids"]) for r in rows] == [ids(t) + b"\1\0\0\0" for _, t in want]
    sizes = [r["n_tokens"] for r in rows]
    assert [r["start"] for r in rows] == [sum(sizes[:k]) for k in range(len(sizes))]
    for doc_id in (5, 3, 1, 7, 4):
        assert token_shards.read_document(spark, folder, doc_id) == [ids(t) + b"\1\0\0\0" for d, t in want if d == doc_id]
    empty = new_work_dir(spark, "shards")
    token_shards.write_token_shards(docs.limit(0), empty, TOKENIZER, end_id=1)
    assert token_shards.read_token_shards(spark, empty).count() == 0


def test_plan_uses_every_piece_and_is_tight():
    rng = np.random.default_rng(2)
    for size, n in [(64, 500), (2048, 30_000), (2048, 3), (5, 40), (1, 3)]:
        counts = np.bincount(np.minimum(rng.geometric(min(1, 2.5 / size), n), size), minlength=size + 1)
        used = np.zeros_like(counts)
        plan = packing.plan_patterns(counts)
        for lengths, repeats in plan:
            assert sum(lengths) <= size and repeats > 0
            np.add.at(used, list(lengths), repeats)
        assert (used == counts).all()
        if n > 10_000:
            assert sum(r for _, r in plan) <= 1.005 * (counts * np.arange(size + 1)).sum() / size
    assert packing.plan_patterns(np.zeros(9, np.int64)) == []


def test_packed_sequences_have_no_gaps(spark, docs, monkeypatch):
    monkeypatch.setattr(packing, "RANK_GROUP", 2)
    pieces = saved(packing.cut_pieces(docs, TOKENIZER, 64, end_id=0), "pieces")
    rows = packing.pack_pieces(pieces, 64).collect()
    assert len(rows) == pieces.count() == len({(r["sequence_id"], r["offset"]) for r in rows})
    sequences = defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


@pytest.mark.parametrize("archive_bytes", [1, 1 << 30])
def test_archive_round_trip_and_look_up(spark, archive_bytes):
    long, short = "<p>" + "é" * 60 + "</p>", "<p>short</p>"
    pages = [(4, "http://www.example.com/a?x=1", long, 0), (2, "https://user@WWW.example.com:8080/a?x=1#top", long, 0),
             (9, "http://other.example.org/", long, 1), (3, "http://a.example.net", short, 1), (5, None, short, 1),
             (6, "bad url\r\nX: y", None, 2), (7, "http://b.example.net/", "", 2), (None, "http://b.example.net/", long, 2)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, digest int")
    folder = new_work_dir(spark, "archive")
    web_archive.write_archive(frame, folder, block_captures=2, archive_bytes=archive_bytes)
    got = {r["page_id"]: r for r in web_archive.read_archive(spark, folder).collect()}
    assert len(got) == len(pages)
    for page_id, _, html, _ in pages:
        r = got[page_id]
        assert r["payload_bytes"] == len((html or "").encode())
        assert r["refers_to"] == (2 if page_id in (4, 9) else None)
        assert r["record_type"] == ("revisit" if page_id in (4, 9) else "response")
        assert r["payload"] is None if page_id in (4, 9) else bytes(r["payload"]) == (html or "").encode()
    assert {r[0] for r in web_archive.look_up(spark, folder, "http://www.example.com/a?x=1")} == {2, 4}
    assert {r[0] for r in web_archive.look_up(spark, folder, "http://b.example.net")} == set()
    assert {r[0] for r in web_archive.look_up(spark, folder, "http://b.example.net/")} == {7, None}
    assert web_archive.look_up(spark, folder, "http://nowhere.example.com/") == []
    empty = new_work_dir(spark, "archive")
    web_archive.write_archive(frame.limit(0), empty)
    assert web_archive.read_archive(spark, empty).count() == 0


def test_look_up_finds_an_address_that_fills_blocks(spark):
    addresses = [f"http://site{i % 7}.example.com/{i % 3}" for i in range(150)] + ["http://site3.example.com/1"] * 40
    frame = spark.createDataFrame([(i, a, "x") for i, a in enumerate(addresses)], "page_id long, url string, html string").coalesce(1)
    folder = new_work_dir(spark, "archive")
    web_archive.write_archive(frame, folder, block_captures=5, archive_bytes=20_000)
    for address in set(addresses):
        want = [i for i, a in enumerate(addresses) if a == address]
        assert sorted(r[0] for r in web_archive.look_up(spark, folder, address)) == want


@pytest.mark.parametrize("shard_bytes", [1 << 26, 64 * 40 * 8])
def test_vector_links_equal_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(vector_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(vector_dedup, "QUERY_BLOCK", 100)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate([base[rng.integers(0, 40, 160)] + rng.normal(scale=0.15, size=(160, 8)), base[:5], 3 * base[:5]])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] + [1.0] * 7, "x"), (903, [None] + [1.0] * 7, "x"),
             (904, [], "x"), (905, [1.0, 2.0], "x"), (906, [1.0, 2.0], "x"), (None, [1.0, 2.0], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    got = vector_dedup.near_duplicate_vectors(frame, 0.95).collect()
    assert len(got) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(close))) if a != b} | {(905, 906), (906, 905)}
    names = [r[0] for r in rows if r[0] is not None]
    group = _plain_components(names, links)
    for r in got:
        v = r["vec_id"]
        assert r["n_links"] == sum(a == v for a, _ in links)
        assert (r["component_id"], r["kept"]) == (group.get(v), group.get(v) == v)
    assert vector_dedup.near_duplicate_vectors(frame.limit(0), 0.95).count() == 0


@pytest.mark.parametrize("groups, size", [(20, 25), (2, 250), (10, 200), (50, 100), (300, 3)])
def test_links_of_many_near_copies(spark, groups, size):
    rng = np.random.default_rng(groups)
    vectors = np.repeat(rng.normal(size=(groups, 32)), size, axis=0) + rng.normal(scale=0.02, size=(groups * size, 32))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_dedup.near_duplicate_vectors(frame, 0.95).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in got} == {(i, size - 1, i // size * size) for i in range(len(vectors))}


def test_a_failed_audit_leads_to_exact_search():
    class Lost(small_world.SmallWorld):
        def search(self, queries, beam):
            return np.full((len(queries), beam), -1)

    vectors = np.eye(30, dtype=np.float32)[np.arange(90) % 30]
    ids = np.arange(90)
    world = Lost(vectors, [np.full((90, 1), -1, np.int32)])
    world.unlisted = ids[:0]
    assert vector_dedup._audited_beam(world, ids, vectors, ids, 0.95) is None
    assert [f.tolist() for f in vector_dedup._linked(world, vectors[:2], None, 0.95)] == [[0, 30, 60], [1, 31, 61]]


def test_a_large_group_does_not_hide_missed_links_of_small_ones():
    class Narrow(small_world.SmallWorld):
        def search(self, queries, beam):  # narrow beams only ever meet the large group
            return np.argsort(-queries @ (self.vectors if beam >= 128 else self.vectors[:200]).T, axis=1)[:, :beam]

    vectors = np.eye(61, dtype=np.float32)[[0] * 200 + [k for k in range(1, 51) for _ in range(2)] + [*range(51, 61)]]
    ids = np.arange(len(vectors))
    world = Narrow(vectors, [np.full((len(vectors), 1), -1, np.int32)])
    world.layers[0][:200, 0] = np.roll(ids[:200], 1)
    world.unlisted = ids[:0]
    assert vector_dedup._audited_beam(world, ids, vectors, ids, 0.95) == 128
    assert vector_dedup._audited_beam(world, ids, vectors[:200], ids[:200], 0.95) == vector_dedup.FIRST_BEAM
    assert vector_dedup._audited_beam(world, ids, vectors[-10:], ids[-10:], 0.95) == vector_dedup.FIRST_BEAM


@pytest.mark.parametrize("block", [4096, 3])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(6)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for p in prints for _ in range(3)]
    prints += [sum(1 << b for b in rng.sample(range(8), 3)) for _ in range(40)]  # a dense family
    rows = [(i, simhash._signed(p)) for i, p in enumerate(prints)] + [(0, simhash._signed(prints[0])), (None, 0)]
    frame = saved(spark.createDataFrame(rows, "doc_id long, fingerprint long"), "prints")
    got = simhash.near_duplicates(frame, 4).collect()
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = _plain_components(range(len(prints)), pairs)
    assert len(got) == len(rows)
    assert all(r["component_id"] == want.get(r["doc_id"]) for r in got)
    assert simhash.near_duplicates(frame.limit(0), 4).count() == 0


def test_pigeonhole_plans_miss_no_pair():
    rng = np.random.default_rng(8)
    for n in (10, 10**6, 10**10):
        bits = (rng.random((500, 64)) < rng.uniform(0.2, 0.8, 64)).astype(float)
        plan = simhash.plan_partitions(n, bits.T @ bits * n / 500, 4)
        for _ in range(2000):
            differs = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(differs & mask in flips for mask, flips in plan)


def test_fingerprint_of_plain_definition():
    import xxhash

    text = "The cat  sat on\tthe mat the cat sat on the"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) % (1 << 64) == want
    assert simhash.fingerprint("One  Two", 4) % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_benchmark_in_several_passes(spark, docs, monkeypatch):
    items = [(1, "two three four"), (2, "absent words"), (3, "Five SIX"), (4, None), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.with_benchmark_matches(docs, benchmark, "m").select("doc_id", "m.*").collect()
    monkeypatch.setattr(decontamination, "TABLE_WORDS", 1)
    parts = decontamination.with_benchmark_matches(docs, benchmark, "m").select("doc_id", "m.*").collect()
    key = lambda r: (r["doc_id"] or 0, r["n_words"])
    assert sorted(whole, key=key) == sorted(parts, key=key)
    found = {r["doc_id"]: (r["item_ids"], [tuple(h) for h in r["hits"]]) for r in whole}
    assert found[5] == (["1", "3"], [(1, 6)]) and found[3] == found[2] == ([], [])
    assert decontamination.with_benchmark_matches(docs, benchmark.limit(0), "m").where("size(m.hits) > 0").count() == 0


def test_secrets_keep_rows_and_columns(spark, docs):
    found = secret_scan.with_secrets(docs)
    assert found.count() == len(ODD_ROWS) and found.columns == [*docs.columns, "secrets"]


def _tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(5, 1), (2, 0), (None, 1), (7, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "a passage that is not there")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("rows", [ODD_ROWS, []])
def test_pipeline_stages_keep_columns(spark, rows):
    folder = new_work_dir(spark, "pipeline-test")
    docs = spark.createDataFrame(rows, DOCS)
    _tables(spark, folder, docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.count() <= len(rows)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == len(rows)


def test_pipeline_decisions(spark):
    folder = new_work_dir(spark, "pipeline-test")
    rng = random.Random(9)
    clean = [" ".join(rng.choice(["river", "stone", "walks", "over", "green", "hills", "slowly"]) for _ in range(60)) for _ in range(30)]
    passage = "the quick brown fox jumps over the lazy dog again today"
    rows = [(i, t) for i, t in enumerate(clean)]
    rows += [(100, clean[0]), (101, f"{clean[1]} {passage}"), (102, f"{clean[2]} password=made0up0value")]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    one, leaks, masked = (stage(spark, docs, folder) for _, stage in corpus_pipeline.STAGES[1:4])
    ids = lambda frame: {r["doc_id"] for r in frame.collect()}
    assert 100 not in ids(one) and set(range(30)) <= ids(one) | {1, 2}
    assert ids(leaks) == ids(docs) - {101}
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == dict(rows) | {102: f"{clean[2]} [assign]"}
