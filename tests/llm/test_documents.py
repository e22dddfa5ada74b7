"""Deduplication, quality rules, mixing and packing against plain Python versions."""

import collections
import hashlib
import itertools
import os
import re
from array import array

import numpy as np
import pytest
import xxhash

from pricegrid.llm import exact_dedup, jobs, mixing, packing, quality_rules, simhash
from pricegrid.llm.components import connected_components

BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
COLUMNS = ("doc_id long, text string, source string, kept string, size string, copies string, "
           "`row` string, `a.b` string, fingerprint string")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: nulls, blanks, ties, copies, odd spaces, added tokens, a very long one."""
    base = " ".join(f"w{i % 37}x{i % 11}" for i in range(400))
    texts = [None, "", " \t\n", "a", "a b", "same text\nhere", "same  text here", "x " * 60_000,
             base, base + " end", base.replace("w5x5", "other"), "one two three four five six " * 3,
             "l1 a\nl1 a\n\nl2 b\nl1 a", "ünïcode \U0001F600 wörds #$% ok", "same\x0btext\x0chere",
             "one <|endoftext|> two\n<|endoftext|><|endoftext|>  three",
             "run" + " " * 1_500_000 + "of\nblanks" + "\t" * 1_500_000, "-" * 1_500_000]
    rows = [(i + 1, t, None if i % 5 == 0 else f"s{i % 3}", "k", "s", None, "r", "ab", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], COLUMNS)


@pytest.fixture(params=["odd rows", "odd", "sf0.01"], scope="module")
def docs(request, spark, data_root, odd_docs):
    if request.param == "odd rows":
        return odd_docs
    return spark.read.parquet(os.path.join(data_root, request.param, "documents.parquet"))


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def test_exact_groups(docs):
    rows = texts_of(docs)
    digest = {i: hashlib.sha256(re.sub(BLANK + "+", " ", t).encode()).hexdigest() for i, t in rows}
    groups = collections.defaultdict(list)
    for i, _ in rows:
        groups[digest[i]].append(i)
    want = sorted((i, min(g := groups[digest[i]]), len(g), i == min(g), digest[i]) for i, _ in rows)
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == want
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(min(g) for g in groups.values())


def test_bloom_filters_find_every_repeated_hash(spark):
    values = spark.range(0, 40_000, numPartitions=7).selectExpr("xxhash64(id % 39000) as hash")
    test = exact_dedup.maybe_repeated(values, 40_000)
    rows = values.select("hash", test("hash").alias("maybe")).collect()
    times = collections.Counter(r["hash"] for r in rows)
    assert all(r["maybe"] for r in rows if times[r["hash"]] > 1)
    assert sum(r["maybe"] for r in rows if times[r["hash"]] == 1) < 2_000


@pytest.mark.parametrize("bits", [0, 1, 300, 4095, 4096, 30_000, 65_536])
def test_filter_blocks_come_back_whole(bits):
    block = np.zeros(65_536, np.uint8)
    block[np.random.default_rng(1).choice(65_536, bits, replace=False)] = 1
    block = np.packbits(block)
    sent = exact_dedup._packed(block)
    assert len(sent) == min(2 * bits, 8192)
    assert (exact_dedup._unpacked(sent) == block).all()


def brute_fingerprint(text):
    text = "".join(c.lower() if c.isascii() else c for c in text)
    words = re.findall(WORD, text)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Components over all pairs of documents, by repeated minimum."""
    ids, values = np.array([i for i, _ in prints]), np.array([p for _, p in prints], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    found = ids.copy()
    while True:
        best = np.where(near, found[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (best == found).all():
            return dict(zip(ids.tolist(), found.tolist(), strict=True))
        found = best


def test_near_groups(docs):
    prints = sorted({i: brute_fingerprint(t) for i, t in texts_of(docs)}.items())
    component = brute_components(prints)
    want = {(i, f"{p:016x}", component[i]) for i, p in prints}
    assert {tuple(r) for r in simhash.near_duplicates(docs).collect()} == want
    left = simhash.drop_near_duplicates(docs)
    assert {r["doc_id"] for r in left.collect()} == {i for i, c in component.items() if i == c}
    assert left.columns == docs.columns


@pytest.mark.parametrize(("distance", "together"), [(0, 1), (1, 1), (4, 1), (5, 1), (4, 2), (4, 3),
                                                    (3, 2)])
def test_links_are_all_close_pairs(spark, distance, together):
    random = np.random.default_rng(3)
    base = random.integers(0, 2**63, 30, dtype=np.uint64)
    prints = {int(b) ^ sum(1 << int(k) for k in random.choice(64, n, replace=False))
              for b in base for n in (0, 1, 2, 3, 4, 6)}
    nodes = {n: np.uint64(p).astype(np.int64).item() for n, p in enumerate(prints)}
    frame = spark.createDataFrame([(p, n) for n, p in nodes.items()], "print long, node long")
    got = {tuple(sorted(r)) for r in simhash.links(frame, distance, together).collect()}
    unsigned = dict(enumerate(prints))
    assert got == {(a, b) for a, b in itertools.combinations(unsigned, 2)
                   if (unsigned[a] ^ unsigned[b]).bit_count() <= distance}


def test_signatures_are_not_broadcast(spark):
    # Made-up fingerprints: so few that Spark would broadcast them if it could choose.
    prints = spark.range(1000).selectExpr("xxhash64(id) as print", "id as node")
    plan = simhash.links(prints, distance=4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 580)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 580)}


def brute_measures(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(docs):
    got = {r[0]: tuple(r)[1:] for r in quality_rules.measure(docs).collect()}
    assert got == {i: brute_measures(t) for i, t in texts_of(docs)}


def test_policies_need_only_the_ledger(docs):
    entries = quality_rules.ledger(docs)
    rows = quality_rules.apply_policy(entries, 2).collect()
    few = [r for r in rows if r["n_words"] < 10]
    assert few and not any(r["kept"] for r in few)
    report = {r["rule"]: r for r in quality_rules.ablation(entries, 2).collect()}
    assert report["few_words"]["rejected"] == len(few)
    assert report["few_words"]["rejected_alone"] == sum(r["failed_rules"] == 1 for r in rows)


def test_targets_reshare_what_is_above_the_limit():
    targets = mixing.source_targets({"a": 100, "b": 10, None: 100, "c": 5}, (1, 2, 3), 3)
    # b may take 30 and c 15; the other 170 go to a (weight 1) and null (weight 1).
    assert targets == {"b": 30, "c": 15, "a": pytest.approx(85), None: pytest.approx(85)}
    assert mixing.source_targets({"a": 0}, (1,), 3) == {"a": 0}


def test_flight_keeps_totals():
    random = np.random.default_rng(1)
    size = np.sort(random.integers(1, 900, 500)).astype(float)[::-1]
    chance = random.random(500)
    found = mixing.flight(chance, size, random)
    assert ((found > 1e-9) & (found < 1 - 1e-9)).sum() <= 2
    assert found.sum() == pytest.approx(chance.sum())
    assert (found * size).sum() == pytest.approx((chance * size).sum())


def test_mix_meets_targets(docs, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 64)
    rows = mixing.mix_counts(docs).collect()
    assert sorted((r["doc_id"], r["size"]) for r in rows) == sorted(
        (i, len(re.findall(WORD, t))) for i, t in texts_of(docs))
    again = mixing.mix_counts(docs.repartition(5)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert max(r["copies"] for r in own) <= 3
        assert abs(taken - own[0]["target"]) <= max(r["size"] for r in own)
        if len(own) > 30:
            assert taken == pytest.approx(own[0]["target"], rel=0.02)


def test_mix_meets_targets_beside_a_large_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 64)
    random = np.random.default_rng(4)
    rows = []
    for source, count in (("a", 700), ("b", 50), ("c", 60), ("d", 40)):
        sizes = [600, *random.integers(5, 120, count - 1).tolist()]
        rows += [(f"{source}{i}", "w " * size, source) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source string")
    taken, target = collections.Counter(), {}
    for r in mixing.mix_counts(docs, weights=(7, 0.7, 0.8, 0.6)).collect():
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert taken == {s: pytest.approx(t, abs=5) for s, t in target.items()}


def test_mixed_rows_are_whole_documents(odd_docs):
    ids = odd_docs.dropDuplicates(["doc_id"])
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_counts(ids).collect()}
    mixed = mixing.mix(ids)
    assert mixed.columns == odd_docs.columns
    times = collections.Counter(r["doc_id"] for r in mixed.collect())
    assert times == {i: n for i, n in copies.items() if n}


def test_packed_tokens_are_the_documents(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], bytes(r["tokens"]), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    texts = texts_of(docs)
    for (doc_id, text), code in zip(texts, tokenizer.encode_batch(
            [t for _, t in texts], add_special_tokens=False), strict=True):
        want = array("I", [*code.ids, 0]).tobytes()
        parts = sorted(set(pieces[doc_id]))
        assert b"".join(p for _, p, _ in parts) == want
        assert all(n == len(want) // 4 for _, _, n in parts)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    if len(texts) > 900:
        assert sum(r["length"] for r in rows) > 0.98 * 1024 * len(sequences)


def test_best_fit_takes_the_tightest_room():
    assert packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [
        (0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]
    random = np.random.default_rng(5)
    lengths = random.integers(1, 1024, 3000).tolist()
    room, places = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in room if r >= lengths[i]]
        room.append((min(fits) if fits else 1024) - lengths[i])
        if fits:
            room.remove(min(fits))
    places = packing.best_fit_decreasing(lengths, 1024)
    assert len({s for s, _ in places}) == len(room)


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert exact_dedup.drop_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(none).count() == 0
    assert quality_rules.ledger(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert packing.pack(none).count() == 0


def test_packed_job_has_checksums(spark, data_root):
    rows = jobs.packed_sequences(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(0 <= r["ids_crc32"] < 2**32 for r in rows)


def test_keys_get_longer_with_the_number_of_fingerprints():
    chosen = [simhash.segments_together(n, 4) for n in (0, 10**6, 10**9, 10**11)]
    assert chosen == [1, 1, 2, 3]
    assert [len(simhash.keys(4, t)) for t in (1, 2, 3)] == [3, 10, 20]
