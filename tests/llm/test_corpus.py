"""Each corpus operator against a plain version of the same rule, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from kiln.llm import chunked_bpe, decontamination, licenses, packing, pseudonyms, repeats, revisits, scaled_sketch, simhash, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", " ", "one", "of of " * 300, "ÀÉ́ İ\tx\ny  z ", "<|endoftext|> a.b, c."]


def made_up(seed, n=60, letters="abcdef", pieces=()):
    pick = random.Random(seed)
    pieces = [*pieces, *(" ".join(pick.choices(letters, k=pick.randint(5, 80))) for _ in range(8))]
    texts = [" ".join(pick.choices(pieces, k=pick.randint(0, 4))) for _ in range(n)] + ODD + ODD
    return list(enumerate(texts))


def frame(spark, rows):
    """The texts as documents, with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], "doc_id bigint, text string, words string, passages string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_simhash_components_match_all_pairs(spark):
    rows = made_up(1)

    def print_of(text):
        words = (text or "").encode().translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))).split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: print_of(t) for i, t in rows}
    component = dict.fromkeys(prints)
    for i in sorted(prints):
        todo = [i] if component[i] is None else []
        while todo:
            component[at := todo.pop()] = i
            todo += [j for j in prints if component[j] is None and (prints[at] ^ prints[j]).bit_count() <= 2]
    got = by_id(simhash.near_duplicate_groups(frame(spark, rows)))
    assert {i: (r["fingerprint"] % 2**64, r["component_id"]) for i, r in got.items()} == {i: (prints[i], component[i]) for i in prints}
    kept = simhash.drop_near_duplicates(frame(spark, rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(component.values()))
    assert simhash.near_duplicate_groups(frame(spark, [])).count() == 0


def test_links_reach_two_bits_and_no_further(spark):
    near = spark.createDataFrame([(0, 0), (1, 3), (2, 12 + 3), (3, -(1 << 63)), (4, 0b1110000)], "id bigint, fingerprint bigint")
    assert {(r["src"], r["dst"]) for r in simhash.near_links(near).collect()} == {(1, 0), (2, 1), (3, 0)}


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_benchmark_passages_match_window_search(spark, block_bytes):
    items = [("long", " ".join("abcdefghijklmnopqrst")), ("copy", "A-b c d e f g h i j k l m n"), ("short", "q r s"), ("none", "!?"), ("null", None)]
    rows = made_up(2, pieces=["a b c d e f g h i j k l m", "x q r s y", "a b c d e f g h i j k l x", "B C d e f g h i j k l m n o p"])
    words = {i: decontamination.normalised_words(t) for i, t in rows}
    got = by_id(decontamination.find_passages(frame(spark, rows), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes))
    for i, own in words.items():
        hit, names = set(), set()
        for name, text in items:
            item = decontamination.normalised_words(text)
            n = min(13, len(item))
            for k in range(len(item) - n + 1 if item else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == item[k:k + n]:
                        hit.update(range(at, at + n))
                        names.add(name)
        found = got[i]["found"]
        assert (found["n_words"], {w for s in found["spans"] for w in range(s["start"], s["end"])}, set(found["items"])) == (len(own), hit, names)


@pytest.mark.parametrize("window, letters", [(50, "ab"), (9, "abcdef"), (12, "ab")])
def test_removed_repeats_match_window_search(spark, window, letters):
    rows = made_up(window, letters=letters, pieces=["a " * 120, "a b " * 60])
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i, own in words.items():
        for k in range(len(own) - window + 1):
            first.setdefault(tuple(own[k:k + window]), i)
    got = by_id(repeats.without_repeats(frame(spark, rows), window))
    for i, own in words.items():
        gone = {w for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for w in range(k, k + window)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert tuple(got[i])[1:] == (len(own), len(gone), kept)


def test_token_ids_match_the_library(spark, tmp_path):
    if not TOKENIZERS:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    rows = made_up(3, letters=["Word,", "other.", "it's", "  ", "\n", "12", "é"])
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    own = Tokenizer.from_file(path)
    got = by_id(chunked_bpe.encode_documents(frame(spark, rows), path))
    for i, text in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert got[i]["token_ids"] == ids and got[i]["decoded_text"] == own.decode(ids, skip_special_tokens=False) and got[i]["text"] == text
    path, start = f"{TOKENIZERS}/byte_bpe_50k.json", 0
    own = Tokenizer.from_file(path)
    got = by_id(packing.read_token_files(packing.write_token_files(frame(spark, rows), path, 2, f"{tmp_path}/tokens")))
    for i, text in rows:
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(got[i])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(tmp_path, bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1000).astype("<u4")
    writer = packing.TokenWriter(f"{tmp_path}/x", bits, block_ids=64)
    for k in range(0, 1000, 37):
        writer.add(k, ids[k:k + 37].tobytes())
    writer.close()
    file = packing.TokenFile(f"{tmp_path}/x")
    assert all((file.tokens(a, b) == ids[a:b]).all() for a, b in ((0, 1000), (63, 65), (999, 1000), (5, 5)))
    assert np.concatenate([part for _, _, part in file.documents(at_once=50)]).tolist() == ids.tolist()


def test_pseudonyms_keep_formats_and_links():
    # All personal data here is made up.
    text = "Jo: jo.doe7@mail.example.com, +1 (377) 555-2355 4111111111111111 on 2001-02-28 from 10.0.0.7; DE89 3704 0044 0532 0130 00; v 1.2.3 id 4111111111111112"
    new, n = pseudonyms.pseudonymise(text, b"key")
    assert n == 6 and new == pseudonyms.pseudonymise(text, b"key")[0] != pseudonyms.pseudonymise(text, b"other")[0]
    assert re.sub("[A-Za-z]", "a", re.sub(r"\d+", "9", new)) == re.sub("[A-Za-z]", "a", re.sub(r"\d+", "9", text))
    card = re.search(r"\b\d{16}\b", new)[0]
    assert card != "4111111111111111" and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert new.endswith("v 1.2.3 id 4111111111111112")
    for odd in (None, "", "nothing here"):
        assert pseudonyms.pseudonymise(odd, b"key") == (odd, 0)
    for size in (2, 3, 10, 257):
        values = [pseudonyms.Permutation(b"key", "test", size)(i) for i in range(size)]
        assert sorted(values) == list(range(size)) and all(v != i for i, v in enumerate(values))


def test_group_mentions_do_not_make_a_text_toxic(spark):
    # Made-up sentences: the insult decides, though one group is named in toxic ones only.
    pick = random.Random(4)
    fill = lambda: " ".join(pick.choices("sun rain tree house river stone".split(), k=6))
    rows = [(f"{fill()} {'muslim' if k % 2 else ''} blockhead", 1) for k in range(60)] + [(f"{fill()} {'christian' if k % 2 else ''}", 0) for k in range(60)] + [(None, 0), ("x", None)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    gap = lambda m: abs(m.score("a muslim by the river") - m.score("a christian by the river"))
    fair, plain = toxicity.fit_toxicity(labelled, fairness=5.0), toxicity.fit_toxicity(labelled, fairness=0.0)
    assert gap(fair) < min(0.05, gap(plain)) and fair.score("tree blockhead") > 0.7 > fair.score("a muslim by the river")
    assert toxicity.fit_toxicity(labelled.where("toxic = 0")).score("blockhead") < 0.01


def test_sketches_estimate_likeness_and_licences_are_placed(spark):
    words = [str(i) for i in range(4000)]
    pair = spark.createDataFrame([(1, " ".join(words), " ".join(words[:1000]), None)], "doc_id int, text string, edited_text string, next_text string")
    own = scaled_sketch.with_sketch(scaled_sketch.with_sketch(pair, "text", "a"), "edited_text", "b")
    part, whole = own.select(scaled_sketch.containment("b", "a"), scaled_sketch.likeness("a", "b")).first()
    assert part == 1 and abs(whole - 0.25) < 0.05
    notice = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software and associated documentation files"
    got = by_id(licenses.find_licences(frame(spark, [(1, f"x y {notice}"), (2, "CC BY-NC cc by nc"), (3, None), (4, "cc")])))
    assert [(p["label"], p["start"], p["exact"]) for p in got[1]["places"]] == [("mit", 2, False)]
    assert sorted((p["label"], p["start"]) for p in got[2]["places"]) == [("cc-by-nc", 0), ("cc-by-nc", 3)]
    assert got[3]["places"] == got[4]["places"] == [] and got[4]["n_words"] == 1


def test_passages_are_cut_out_beyond_a_length_or_coverage(spark):
    say = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    benchmark = spark.createDataFrame([("a", say("a", 13)), ("b", say("b", 60)), ("c", None)], "item_id string, text string")
    short, long = say("A", 13).replace(" ", ", "), say("b", 60)
    rows = [(1, f"É (x) {short}! Then é."), (2, f"{say('x', 900)} {short}. {say('y', 900)}"), (3, f"{say('x', 900)}: {long}; then {short}? {say('y', 900)}"), (4, short), (5, None), (6, "")]
    got = {i: r["text"] for i, r in by_id(decontamination.remove_passages(frame(spark, rows), benchmark)).items()}
    assert got == {1: "É (x) ! Then é.", 2: rows[1][1], 3: f"{say('x', 900)}: ; then {short}? {say('y', 900)}", 4: "", 5: None, 6: ""}


def test_sketches_of_short_texts_give_the_exact_likeness(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choices("abcdefghij", k=n)) for n in (1, 4, 6, 9, 12, 15, 20, 40, 60)]
    rows = [(i, t, t[:len(t) * 3 // 4] + " end") for i, t in enumerate(texts)]
    shingles = lambda t: {tuple(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))}
    pairs = spark.createDataFrame(rows, "doc_id int, text string, edited_text string").selectExpr("*", "repeat(concat(text, ' '), 2) next_text")
    got = by_id(scaled_sketch.version_likeness(pairs))
    for i, text, edited in rows:
        for other, name in ((edited, "near_edited"), (f"{text} {text}", "near_next")):
            a, b = shingles(text), shingles(other)
            assert got[i][name] == pytest.approx(len(a & b) / len(a | b), abs=1e-12 if len(b) <= 64 else 0.1)
    long = " ".join(map(str, range(3000)))
    sizes = spark.createDataFrame([(long, "1 2 3 4 5 6", " ".join(map(str, range(300))))], "text string, few string, part string")
    for name in ("text", "few", "part"):
        sizes = scaled_sketch.with_sketch(sizes, name, f"of_{name}")
    few, part, whole = sizes.select(scaled_sketch.containment("of_few", "of_text"), scaled_sketch.containment("of_part", "of_text"), scaled_sketch.likeness("of_part", "of_text")).first()
    assert few in (None, 1) and part == 1 and abs(whole - 0.1) < 0.05


def test_revisits_get_the_latest_earlier_response(spark):
    # Made-up archive records.
    rows = [(1, "http://A.example/p?b=1&a=2", 10, "response", {"ETag": '"1"', "Content-Length": "5"}, "one"), (2, "https://a.example:443/p?a=2&b=1#x", 20, "response", {"ETag": '"2"', "Content-Length": "3"}, "two"),
            (3, "a.example/p?a=2&b=1", 30, "revisit", {"etag": 'W/"2"', "content-length": "0", "Age": "9"}, None), (4, "http://a.example/p?a=2&b=1", 20, "revisit", {"ETag": '"1"'}, None),
            (5, "http://a.example/p?a=2&b=1", 40, "revisit", {"ETag": '"1"'}, None), (6, "http://b.example/", 40, "revisit", None, None), (7, None, None, "revisit", None, None)]
    records = spark.createDataFrame(rows, "record_id int, url string, s long, kind string, headers map<string,string>, payload string").selectExpr("*", "timestamp_seconds(s) captured_at")
    for parts in (1, 4, 1000):
        got = {r["record_id"]: (r["status"], r["response_id"], r["payload"]) for r in revisits.resolve_revisits(records, parts).collect()}
        assert got == {3: ("resolved", 2, "two"), 4: ("resolved", 1, "one"), 5: ("changed", 2, None), 6: ("no response", None, None), 7: ("no response", None, None)}
    assert revisits.resolve_revisits(records).where("record_id = 3").first()["headers"] == {"etag": 'W/"2"', "content-length": "3", "age": "9"}
