"""Licence labels of made-up notices, and exact phrases against a plain count."""

import random
import re

from kiln.llm import licenses

NOTICES = {
    "This work is licensed under the GNU General Public License version 2.": {"gpl-2"},
    "It is licensed under the GNU General Public License, version 3 or later": {"gpl-3"},
    "licensed under the GNU Lesser General Public License version 3": {"lgpl"},
    "licensed under a Creative Commons Attribution 4.0 license": {"cc-by"},
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 license": {"cc-by-sa"},
    "licensed under a Creative Commons Attribution-NonCommercial 4.0 license": {"cc-by-nc"},
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": {"lgpl"},
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": {"gpl"},
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License": {"apache-2"},
    "licensed under the terms of a public contract": set(),
}


def test_notices_get_the_label_of_their_own_licence(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id int, text string")
    got = {r["doc_id"]: {p["label"] for p in r["places"]} for r in licenses.find_licences(docs).collect()}
    assert got == dict(enumerate(NOTICES.values()))


def test_phrases_match_a_plain_count(spark):
    pick = random.Random(3)
    pieces = ["under the MIT license", "under the mit", "license", "Apache License, version 2", "apache license version", "2", "CC-BY-NC", "cc by", "nc", "é x", "cc by cc by nc"]
    texts = [" ".join(pick.choices(pieces, k=pick.randint(0, 12))) for _ in range(150)] + [None, "", "cc"]
    docs = spark.createDataFrame([*enumerate(texts), (None, "cc by nc")], "doc_id int, text string")
    got = {r["doc_id"]: sorted((p["label"], p["start"]) for p in r["places"] if p["exact"]) for r in licenses.find_licences(docs).collect()}
    phrases = [(n.label, n.words.split()) for n in licenses.PHRASES]
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    assert got == {i: sorted((label, at) for label, p in phrases for at in range(len(w)) if w[at:at + len(p)] == p) for i, w in enumerate(words)}
