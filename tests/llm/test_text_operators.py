"""Each operator on small rows with odd ones among them: NULLs, empty and
repeated texts, ties, clashing column names, and no rows at all."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from assetlake.llm import exact_dedup, licenses, packing, repeated_text, search, sharding, simhash, toxicity, web_archive, word_tokens
from assetlake.llm.working import WorkingTables

DOCS = "doc_id long, text string, score double, key string"


def invented(seed: int, words: int) -> str:
    """Made-up prose for the tests."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioulnrstdk") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    shared = invented(99, 120)
    rows = [(k, invented(k, 40 + 13 * k)) for k in range(12)]
    rows += [(20, rows[3][1]), (21, rows[3][1].replace(" ", "\n\t", 5)), (22, rows[5][1] + " more"), (23, f"{invented(50, 30)} {shared} end")]
    rows += [(24, f"{shared} {invented(51, 60)}"), (25, None), (26, ""), (27, "  "), (28, "a" * 3_000), (29, "é" * 500), (30, shared + shared)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts in a table whose other columns have names the operators use."""
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def vocabulary(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def same_text(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.sha2(text.cast("binary"), 256).substr(1, 1)], ids=["sha256", "colliding"])
def test_exact_duplicates(docs, texts, digest):
    groups = defaultdict(list)
    for number, text in texts:
        groups[same_text(text)].append(number)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    found = exact_dedup.exact_duplicates(docs, digest=digest).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected


def test_registry_remembers_earlier_documents(spark):
    registry = exact_dedup.TextRegistry(spark, WorkingTables(spark, "registry-test").path("seen"))
    schema = "id long, key long, digest binary, file string"
    registry.absorb(spark.createDataFrame([(5, 0, b"a", ""), (6, 0, b"b", "")], schema))
    registry.absorb(spark.createDataFrame([(7, 0, b"a", ""), (2, 0, b"b", "")], schema))
    assert {bytes(r["digest"]): (r["first"]["id"], r["group_size"]) for r in registry.seen().collect()} == {b"a": (5, 2), b"b": (2, 2)}


def test_dropping_duplicates_keeps_columns_and_one_of_repeated_rows(spark, docs):
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        kept = drop(docs.unionByName(docs))
        assert kept.columns == docs.columns
        ids = [r["doc_id"] for r in kept.collect()]
        assert len(ids) == len(set(ids)) and 3 in ids and 20 not in ids
    unnamed = spark.createDataFrame([(None, "one"), (None, "two"), (None, "two")], "doc_id long, text string")
    assert sorted(r["text"] for r in exact_dedup.drop_exact_duplicates(unnamed).collect()) == ["one", "two"]


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs, texts):
    found = {r["doc_id"]: r["fingerprint"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: f"{plain_fingerprint(t):016x}" for i, t in texts}


@pytest.mark.parametrize("long_list", [2_000, 3], ids=["short-lists", "split-lists"])
def test_links_reach_everything_within_three_bits(spark, monkeypatch, long_list):
    monkeypatch.setattr(simhash, "LONG_LIST", long_list)
    pick = random.Random(5)
    points = set()
    for _ in range(12):
        point = pick.getrandbits(64)
        for _ in range(12):
            points.add(point)
            for _ in range(pick.randint(1, 5)):
                point ^= 1 << pick.randrange(64)
    points = sorted(p - (1 << 64) if p >> 63 else p for p in points)
    root = {p: p for p in points}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in points:
        for b in points:
            if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    tables = WorkingTables(spark, "links-test")
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in points], "point long"), 3, tables)
    found = {r["node"]: r["root"] for r in simhash.connected_components(links, tables).collect()}
    assert {p: found.get(p, p) for p in points} == {p: find(p) for p in points}


def test_repeated_strings(docs, texts):
    raw = {i: (t or "").encode() for i, t in texts}
    length = 200
    counts = Counter(t[p : p + length] for t in raw.values() for p in range(len(t) - length + 1))
    for row in repeated_text.remove_repeats(docs, length=length).collect():
        text = raw[row["doc_id"]]
        gone = {q for p in range(len(text) - length + 1) if counts[text[p : p + length]] > 1 for q in range(p, p + length)}
        kept = bytes(b for p, b in enumerate(text) if p not in gone)
        assert row["unrepeated"]["sha256"] == hashlib.sha256(kept).hexdigest()
        assert {q for s in row["unrepeated"]["spans"] for q in range(s["start"], s["end"])} == gone
        assert row["unrepeated"]["text"] == kept.decode(errors="ignore")


def test_long_texts_are_parsed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PART", 1_000)
    passage = invented(1, 150)
    rows = [(1, f"{invented(2, 700)} {passage} {invented(3, 400)}"), (2, f"{invented(4, 300)}, {passage}")]
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=200).collect()
    for row in found:
        (span,) = row["unrepeated"]["spans"]
        assert passage in row["text"].encode()[span["start"] : span["end"]].decode()
        assert span["end"] - span["start"] <= len(passage) + 3


def test_the_pipeline_cuts_passages_of_over_fifty_words(spark):
    passage = invented(21, 51)
    assert len(passage) < 400
    texts = [f"{invented(22, 90)} {passage} {invented(23, 40)}", f"{invented(24, 60)} {passage} {invented(25, 80)}", invented(26, 200)]
    rows = [(i, text, len(text)) for i, text in enumerate(texts)]
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()}
    assert passage not in kept[0] and passage not in kept[1]
    assert kept[2] == texts[2]


def test_packing(spark, docs, texts):
    book = vocabulary("byte_bpe_50k.json")
    breeding = packing.Breeding(island=10)
    places = WorkingTables(spark, "packing-test").save("places", packing.pack_documents(docs, book, capacity=64, breeding=breeding))
    from tokenizers import Tokenizer

    expected = {i: [*Tokenizer.from_str(book).encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts}
    rows = places.collect()
    packed = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(docs, places, book, capacity=64).collect()}
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        part = packed[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]]
        assert zlib.crc32(part.tobytes()) == row["ids_crc32"] and row["start"] == len(found[row["doc_id"]])
        found[row["doc_id"]].extend(part.tolist())
    assert found == expected
    assert all(len(ids) <= 64 for ids in packed.values())
    assert sum(map(len, packed.values())) == sum(map(len, expected.values()))
    assert len(packed) <= 1.1 * sum(map(len, expected.values())) / 64 + len(texts) / 10


def test_very_long_white_space_has_the_same_tokens():
    from tokenizers import Tokenizer

    from assetlake.llm.byte_tokens import tokenizer_of

    book = vocabulary("byte_bpe_50k.json")
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 60_000, "x \t" * 3 + " \n" * 40_000 + "y"):
        assert tokenizer_of(book).encode(text).tolist() == Tokenizer.from_str(book).encode(text, add_special_tokens=False).ids


def test_breeding_never_gets_worse_and_packs_everything():
    pick = np.random.default_rng(3)
    lengths = Counter(pick.integers(1, 100, 300).tolist())
    breeding = packing.Breeding()
    first = packing.first_packings(lengths, 100, 4, pick)
    best = packing.breed(first, lengths, 100, breeding, pick)[0]
    assert Counter(n for s in best for n in s) == lengths
    assert max(map(sum, best)) <= 100 and len(best) <= min(map(len, first))


def test_word_tokens(spark, texts):
    from tokenizers import Tokenizer

    book = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(book)
    # made-up texts with characters that are easily split or folded wrongly
    odd = ["İstanbul ΟΔΟΣ", "é ﬁ ½ ²", "<|endoftext|> hi <|EndOfText|>", "a\x1cb\x1f c", "don't THEY'LL", "日本語 😀😀", "\x00x", "x　y z"]
    given = [t for _, t in texts] + odd
    found = word_tokens.encode_and_decode(spark.createDataFrame([(t,) for t in given], "text string"), book).collect()
    for row in found:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["encoded"]["ids"] == ids and row["encoded"]["n_tokens"] == len(ids)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row["encoded"]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_shards(docs, texts):
    rows = sharding.shard_documents(docs.unionByName(docs), 5).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    raw = {i: (t or "").encode() for i, t in texts}
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {(i, len(t) + 16, zlib.crc32(t)) for i, t in raw.items()}


def test_another_shard_moves_few_documents():
    counts = {cell: 10 for cell in range(sharding.CELLS)}

    def owners(shards):
        return {(p["cell"], k): p["shard"] for p in sharding.walk(counts, shards) for k in range(p["low"], p["high"])}

    before, after = owners(20), owners(21)
    assert sum(before[k] != after[k] for k in before) < 0.2 * len(before)


def test_web_archive_round_trip(spark):
    tricky = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.</p>" * 3
    pages = [(1, "http://a.example/x?y=1", tricky), (2, None, None), (3, "http://b.example/\r\n", "short"), (4, "not an address", "short")]
    pages += [(k, f"http://c.example/{k}", "ü" * 60) for k in (9, 7, 8)]
    path = WorkingTables(spark, "archive-test").path("archive")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    captures = web_archive.assemble_captures(web_archive.read_archive(spark, path)).collect()
    found = {int(re.search(r"page-id: (\d+)", c["metadata"]["fields"])[1]): c for c in captures}
    for number, _, html in pages:
        response, payload = found[number]["response"], (html or "").encode()
        assert response["payload_bytes"] == len(payload) and response["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert response["record_type"] == ("revisit" if number in (8, 9) else "response")
        assert bytes(response["payload"]) == (b"" if number in (8, 9) else payload)
        assert found[number]["request"]["fields"].startswith("GET ")
    assert found[8]["response"]["refers_to"] == found[7]["response"]["record_id"]


def test_no_record_is_lost_where_the_reader_refills_its_buffer(spark):
    path = WorkingTables(spark, "archive-test").path("long")
    pages = spark.range(4_000).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.repeat(F.lit("é"), (F.col("id") % 97).cast("int")).alias("html"))
    web_archive.write_archive(pages.coalesce(1), path)
    records = web_archive.read_archive(spark, path)
    assert {r["record_type"]: r["count"] for r in records.groupBy("record_type").count().collect() if r["record_type"] in ("request", "metadata")} == {"request": 4_000, "metadata": 4_000}


def test_search_equals_scoring_everything(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(search, "QUERY_WORDS", 500)
    held = {i: Counter(re.findall(r"[^\W_]+", (t or "").lower())) for i, t in texts}
    size = {i: sum(c.values()) for i, c in held.items()}
    mean = sum(size.values()) / len(held)
    files = Counter(w for c in held.values() for w in c)
    weight = {w: math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) for w, n in files.items()}
    found = defaultdict(list)
    for row in search.search(docs, docs, most=3).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append((row["doc_id"], round(row["score"], 9)))
    for query, own in held.items():
        scores = {
            i: sum(weight[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * size[i] / mean)) for w in own if c[w]) for i, c in held.items()
        }
        assert found[query] == sorted(((i, round(s, 9)) for i, s in scores.items() if s), key=lambda x: (-x[1], x[0]))[:3]


def test_licenses(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c/one.txt", "nothing"),
        ("a/b/LICENSE.md", "intro\nLicensed under the Apache License, Version 2.0.\nmore"),
        ("a/two.txt", "text\r\nLicensed under CC BY-NC 4.0."),
        ("a/three.txt", None),
        ("z/four.txt", "the MIT people released a paper under pressure, without any license at all"),
        (None, "x"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {(r["path"], r["license"], r["license_from"], r["license_file"]) for r in found} == {
        ("a/LICENSE", "MIT", "file", "a/LICENSE"),
        ("a/b/c/one.txt", "Apache-2.0", "directory", "a/b/LICENSE.md"),
        ("a/b/LICENSE.md", "Apache-2.0", "file", "a/b/LICENSE.md"),
        ("a/two.txt", "CC-BY-NC-4.0", "file", "a/two.txt"),
        ("a/three.txt", "MIT", "directory", "a/LICENSE"),
        ("z/four.txt", None, None, None),
        (None, None, None, None),
    }


def test_nearest_license_file_decides_even_if_unknown(spark):
    # made-up licence files
    rows = [
        ("LICENSE", "Licensed under the Apache License, Version 2.0."),
        ("a.txt", "x"),
        ("vendor/x/LICENSE", "You may do with this what you like on Tuesdays."),
        ("vendor/x/src/b.txt", "x"),
        ("vendor/y/NOTICE", "Written by the people of y."),
        ("vendor/y/c.txt", "x"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r["path"]: (r["license"], r["license_file"]) for r in found} == {
        "LICENSE": ("Apache-2.0", "LICENSE"),
        "a.txt": ("Apache-2.0", "LICENSE"),
        "vendor/x/LICENSE": (None, "vendor/x/LICENSE"),
        "vendor/x/src/b.txt": (None, "vendor/x/LICENSE"),
        "vendor/y/NOTICE": ("Apache-2.0", "LICENSE"),
        "vendor/y/c.txt": ("Apache-2.0", "LICENSE"),
    }


def test_toxicity_finds_the_offending_sentence(spark):
    # made-up insults; one sentence of every third text holds one
    rows = []
    for k in range(240):
        insult = f" You {random.Random(k).choice(['grobnik', 'zworf', 'plimpel'])} {invented(k, 2)}." if k % 3 == 0 else ""
        rows.append((k, f"{invented(k, 8)}. {invented(k + 500, 9)}.{insult} {invented(k + 900, 7)}.", int(k % 3 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 160], "doc_id long, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.score_documents(docs, toxicity.train(docs, labels)).collect()}
    right = sum((scored[k]["toxicity"]["score"] >= 0.5) == bool(toxic) for k, _, toxic in rows if k >= 160)
    assert right >= 76
    assert scored[900]["toxicity"]["score"] == scored[901]["toxicity"]["score"] == 0
    spans = [(k, s) for k, _, toxic in rows if toxic for s in scored[k]["toxicity"]["offending"]]
    pointed = [scored[k]["text"][s["start"] : s["start"] + s["length"]] for k, s in spans]
    assert sum(t.startswith(" You ") for t in pointed) >= 0.9 * len(pointed) > 60


def test_no_rows(spark, nothing):
    book, words = vocabulary("byte_bpe_50k.json"), vocabulary("word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = WorkingTables(spark, "empty-test").path("archive")
    web_archive.write_archive(nothing, path, "doc_id", "key", "text")
    for empty in (
        exact_dedup.drop_exact_duplicates(nothing),
        simhash.drop_near_duplicates(nothing),
        repeated_text.remove_repeats(nothing),
        packing.pack_documents(nothing, book),
        word_tokens.encode_and_decode(nothing, words),
        sharding.shard_documents(nothing, 4),
        search.search(nothing, nothing),
        licenses.scan_licenses(nothing, path_col="key"),
        toxicity.score_documents(nothing, toxicity.train(nothing, labels)),
        web_archive.assemble_captures(web_archive.read_archive(spark, path)),
    ):
        assert empty.count() == 0
