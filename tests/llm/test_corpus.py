"""Corpus operators against plain re-computations over small rows; every text is made up for the test."""

import os
import pickle
import random
import re
import textwrap
import zlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from petstar.llm import (batches, chat, decontamination, licences, ngram_join, packing, quality, queries, sharding, token_files,
                         toxicity, url_filter, words)
from petstar.llm.tokens import word_encoder

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "one two three four", "A a  A\na\x0bB's <|endoftext|>", "Straße É. x%%% | y", "no\n\nno\nno", "~ ## !!"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Dog,", "cat.", "été"]
    found = list(ODD)
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 90))
        found.append(" ".join(base))
        for edits in (0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            found.append(rng.choice((" ", "\n")).join(copy))
    found.append(" ".join(rng.choices(words, k=5000)))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Texts under ids of their own, with columns whose names operators use too."""
    rows = [(i * 3 + 1, t, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, score double")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def brute_components(texts):
    sets = {}
    for i, t in enumerate(texts):
        w = SPACE.findall(lower(t))
        sets[i * 3 + 1] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    links = {a: sum(a != b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 for b in sets) for a in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and label[a] != label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i], links[i]) for i in sets}


@pytest.mark.parametrize("block", [4000, 4])
def test_near_copies_equal_all_pairs(docs, texts, block):
    got = ngram_join.link_documents(docs, block=block).collect()
    assert len(got) == len(texts)
    want = brute_components(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == want
    uncounted = ngram_join.link_documents(docs, block=block, count=False).collect()
    assert sorted(map(tuple, uncounted)) == sorted((i, *want[i][:2]) for i in want)


def test_near_copies_of_no_or_repeated_rows(spark, empty):
    assert ngram_join.link_documents(empty).collect() == []
    rows = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (3, None)], "doc_id long, text string")
    got = sorted(map(tuple, ngram_join.link_documents(rows).collect()), key=str)
    assert got == [(2, 1, 2, 1), (2, 1, 2, 1), (3, 0, 3, 0), (None, 1, None, 0)]


def test_shards_have_equal_bytes_and_places_without_gaps(spark, docs, texts, empty, scratch):
    slotted = sharding.with_slots(docs)
    sizes = sharding.slot_sizes(slotted)
    sharding.save_map(sharding.first_map(spark, 4), scratch + "/map")
    sharding.save_map(sharding.rebalance(sharding.load_map(spark, scratch + "/map"), sizes, 4), scratch + "/map")
    got = sharding.assign(slotted, sizes, sharding.load_map(spark, scratch + "/map")).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == sorted(
        (i * 3 + 1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts))
    load = {k: sum(r["size"] for r in got if r.shard == k) for k in range(4)}
    biggest = max(r["size"] for r in got)
    rest = sorted(load.values())[:3]
    assert max(load.values()) <= max(biggest, sum(load.values()) / 4) + 200 and rest[-1] - rest[0] < 200
    for k in load:
        assert sorted(r.slot for r in got if r.shard == k) == list(range(sum(r.shard == k for r in got)))
    assert sharding.load_map(spark, scratch + "/map", 0).count() == sharding.load_map(spark, scratch + "/map").count() == sharding.SLOTS
    none = sharding.with_slots(empty)
    assert sharding.assign(none, sharding.slot_sizes(none), sharding.first_map(spark, 4)).collect() == []


def test_ids_equal_the_plain_tokenizer(tokenizer):
    rng, plain = random.Random(12), Tokenizer.from_file(tokenizer)
    # Letters with combining marks, some of which are one character only in lower case.
    signs = [*"aTtJjHhWwYyEeZ", "\u0308", "\u030c", "\u0331", "\u030a", "\u0301", "\u0327", "É", "ß", " ", "\n", "-", "'", "3", ".", "字"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(1_500)] + ["H\u0331asan", "<|endoftext|>T\u0308"]
    ids, first = word_encoder(tokenizer).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_is_a_round_trip(spark, docs, texts, empty, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    pieces = packing.token_pieces(docs, tokenizer, 64, 0)
    rows = packing.pack(pieces, 64).collect()
    ids = {i * 3 + 1: encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    found, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        own = list(memoryview(bytes(r.ids)).cast("I"))
        assert r.start == len(found.get(r.doc_id, [])) and r.length == len(own)
        found.setdefault(r.doc_id, []).extend(own)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == ids
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= 1.05 * sum(map(len, ids.values())) / 64 + 1
    assert packing.pack(packing.token_pieces(empty, tokenizer, 64, 0), 64).collect() == []


def test_token_files_are_a_round_trip(spark, docs, texts, empty, tokenizer, scratch):
    encode = Tokenizer.from_file(tokenizer).encode
    token_files.write_token_files(docs, scratch + "/tokens", tokenizer, 1)
    start, want = 0, []
    for i, t in enumerate(texts):
        ids = encode(t or "", add_special_tokens=False).ids + [1]
        want.append((i * 3 + 1, start, len(ids), ids))
        start += len(ids)
    got = token_files.read_token_files(spark, scratch + "/tokens").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, list(memoryview(bytes(r.ids)).cast("I"))) for r in got] == want
    token_files.write_token_files(empty, scratch + "/none", tokenizer, 1)
    assert token_files.read_token_files(spark, scratch + "/none").collect() == []


def brute_hits(text, items):
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, names = cut.findall(lower(text)), set(), set()
    for name, item in items:
        own = cut.findall(lower(item))
        n = min(13, len(own))
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
        for k in range(len(words) - n + 1 if n else 0):
            if tuple(words[k:k + n]) in windows:
                hit.update(range(k, k + n))
                names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("broadcast_bytes", [1 << 24, 60])
def test_benchmark_passages(spark, docs, texts, broadcast_bytes):
    items = [(1, texts[12]), (2, " ".join(texts[20].upper().split()[3:22])), (10, "W5!"), (3, None), (4, "..."), (1, texts[12]), (None, "one two")]
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), broadcast_bytes=broadcast_bytes)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == {
        i * 3 + 1: brute_hits(t, items) for i, t in enumerate(texts)}
    none = decontamination.find_passages(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("n_hit > 0 or size(items) > 0").count() == 0


def test_quality_counts(docs, texts, empty):
    def counts(text):
        text = text or ""
        words, lines = SPACE.findall(text), [x for x in text.split("\n") if SPACE.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        return len(words), sum(map(len, words)), sum(map(text.count, quality.SYMBOLS)), len(lines) - len(set(lines)), len(again)

    judged = quality.judge_quality(docs, [0.0] * 8)
    short = [(i * 3 + 1, t) for i, t in enumerate(texts) if len(t or "") < 5000]
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged.collect()}
    assert {i: got[i] for i, _ in short} == {i: counts(t) for i, t in short}
    assert quality.likelihood_ratios(empty, empty, buckets=4) == [0.0] * 4


def test_trusted_ids_are_not_sent_whole_to_every_task(spark, monkeypatch, capsys):
    docs = spark.createDataFrame([(1, "a garden"), (2, "a tree")], "doc_id long, text string")
    monkeypatch.setattr(type(docs), "collect", lambda df: df.explain() or [])
    quality.likelihood_ratios(docs, docs.where("doc_id = 1"), buckets=4)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_texts_are_hashed_a_megabyte_at_a_time():
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 10_000] * 40})
    parts = list(words.slices(batch))
    assert sum(p.num_rows for p in parts) == 40 and max(p.num_rows for p in parts) * 110_000 <= 1 << 20


def test_columns_are_computed_over_small_pieces_of_text(spark):
    rows = [(i, "some words " * 1_000) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = batches.add_columns(docs, "piece_bytes long", lambda part: [pa.array([part.column("text").nbytes] * part.num_rows)])
    got = [r.piece_bytes for r in found.collect()]
    assert len(got) == 100 and max(got) < 300_000


def test_likeness_tells_trusted_text_from_junk(spark):
    rows = [(i, " ".join(random.Random(i).choices(["the", "tree", "grows", "slowly"], k=60)) if i % 2 else "$$$ buy ### now " * 20) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality.likelihood_ratios(docs, docs.where("doc_id % 4 = 1"), buckets=256)
    got = {r.doc_id: r.likeness for r in quality.with_likeness(docs, ratios).collect()}
    assert min(v for i, v in got.items() if i % 2) > 0 > max(v for i, v in got.items() if not i % 2)


def test_toxicity_on_held_out_documents(spark, empty):
    rng, plain, rude = random.Random(3), [f"p{i}" for i in range(200)], ["scoundrel", "nitwit", "oaf"]
    rows = [(i, " ".join(rng.choices(plain, k=40) + (rng.choices(rude, k=3) if i % 5 == 0 else []))) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 600, 2)], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 600"), labels)
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == 902 and all(0 <= r.score <= 1 for r in got)
    held_out = [(r.score >= 0.7, r.doc_id % 5 == 0) for r in got if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert toxicity.train(empty, labels.limit(0)).score(pa.array(["x", None])).max() < 0.01


def test_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    want = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"), "http://internet": ("internet", "", None, "allow"),
        "https://porn.org/fr/#a": ("porn.org", "/fr/", "org/fr/", "allow"), "https://x.com/casino": ("x.com", "/casino", None, "block"),
        "https://x.com/casinos": ("x.com", "/casinos", None, "allow"), "https://x.com/free": ("x.com", "/free", None, "allow"),
        "https://x.com/free-bets": ("x.com", "/free-bets", None, "block"), "https://x.com/free/free": ("x.com", "/free/free", None, "allow"),
        "http://www.spam-farm.com/": ("www.spam-farm.com", "/", None, "block"),
        "http://adult-webcams.com": ("adult-webcams.com", "", None, "block"), "http://buy-tramadol.com": ("buy-tramadol.com", "", None, "block"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "x.net/a": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "mine") for u in want], "url string, verdict string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()} == want


def test_memory_of_benchmark_windows_follows_the_text():
    rng = random.Random(6)
    for size in (1, 10):
        items = [(i, " ".join(rng.choices([f"w{n}" for n in range(9000)], k=rng.choice((5, 200))))) for i in range(500 * size)]
        assert len(pickle.dumps(decontamination.item_windows(items))) < 9 * sum(len(t) for _, t in items) + (2 << 20)


def test_addresses_are_judged_by_words_in_any_form():
    terms = url_filter.vocabulary()
    good = ["https://news.test/winners/how-to-win", "https://safe.test/hacker/how-to-hack", "https://mail.test/stop-spam", "https://help.test/remove-malware",
            "https://health.test/drugs/xanax", "https://school.test/adult-education", "https://essex.test/middlesex", "https://a.test/free", ""]
    bad = ["https://spam-farm.test/", "https://a.test/free-poker-bonus", "https://porn.test", "https://x.test/?q=buy-viagra", "https://a.test/cheap-pills"]
    assert [a for a in good if url_filter.is_listed(a, terms)] == [] and [a for a in bad if not url_filter.is_listed(a, terms)] == []


def test_addresses_equal_a_search_word_by_word():
    rng = random.Random(8)
    strict, soft = ["ab", "b-b/b-bs"], ["a/as", "b", "c-a/c"]
    terms = url_filter.vocabulary(strict, soft)
    for _ in range(3000):
        address = "".join(rng.choices("abcs-/.é", k=rng.randint(0, 9)))
        found = [{t for t in group if any(re.search(f"(?<![a-z0-9]){f}(?![a-z0-9])", address) for f in t.split("/"))} for group in (strict, soft)]
        assert url_filter.is_listed(address, terms) == bool(found[0] or len(found[1]) >= 2), address


def test_licences(spark):
    notice, longer = "Licensed under the Apache License, Version 2.0.", "released  UNDER the MIT license"
    rows = [(1, f"Some prose here.\n{notice}\nMore of it."), (2, f"{longer}\n{notice}"), (3, f"It is {notice} and this goes on and on for long"),
            (4, None), (5, "the License"), (6, notice.replace("the", "this"))]
    got = {r.doc_id: [x["name"] for x in r.licences] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["Apache-2.0", "MIT"], 3: ["Apache-2.0"], 4: [], 5: [], 6: []}


def test_licence_texts_are_found_however_they_are_wrapped(spark):
    known = licences.known_licences()
    want, rows = {}, []
    for name, texts in known.items():
        for text in texts:
            for width in (40, 78, 10**6):
                want[len(rows)] = [name]
                rows.append((len(rows), "Some prose of the author.\n" + textwrap.fill(" ".join(text.split()), width) + " And more of it."))
    both = " ".join([known["GPL-3.0"][-1], known["MIT"][0], known["BSD-2-Clause"][-1]])
    want[len(rows)] = ["BSD-2-Clause", "GPL-3.0", "MIT"]
    rows.append((len(rows), both))
    want[len(rows)] = []
    rows.append((len(rows), "version 2 0 " * 50 + "under the terms of the " * 50))
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: sorted(x["name"] for x in r.licences) for r in found} == want


def test_all_licences_of_a_document_are_returned(spark, scratch):
    rows = [(1, "Released under the MIT License.\nLicensed under CC BY 4.0."), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(scratch + "/documents.parquet")
    got = {r.doc_id: (r.licence, r.n_licences, [x["name"] for x in r.licences]) for r in queries.find_document_licences(spark, scratch).collect()}
    assert got == {1: ("CC-BY-4.0", 2, ["CC-BY-4.0", "MIT"]), 2: (None, 0, [])}


@pytest.mark.parametrize("part_turns", [500, 2])
def test_chats_keep_the_longest_snapshot(spark, part_turns):
    # Made-up turns of logged chats.
    a = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None), ("user", "")]
    logs = {1: a[:2], 2: a, 3: a[:4], 4: [*a[:1], ("assistant", "what?")], 5: a, 6: a[:3] + [("assistant", "")], 7: a[:1]}
    rows = [(c, i, role, text) for c, turns in logs.items() for i, (role, text) in enumerate(turns)]
    rows += [rows[0], rows[5], (8, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.render_conversations(turns, part_turns).orderBy("conv_id", "part").collect()
    assert {r.conv_id: r.n_turns for r in got} == {2: 5, 4: 2, 6: 4, 8: 1}
    whole = "".join(r.text for r in got if r.conv_id == 2)
    assert whole == "".join(f"<|im_start|>{role}\n{text or ''}<|im_end|>\n" for role, text in a)
    assert chat.render_conversations(turns.limit(0)).collect() == []

