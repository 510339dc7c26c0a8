"""All stages of the corpus pipeline over a small made-up corpus with odd rows."""

import os
import random

import pytest

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_text(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    pick = random.Random(1)
    say = lambda n=60: " ".join(pick.choices([f"w{k}" for k in range(3000)], k=n))
    rows = [(i, say() + (" blockhead" * 3 if i % 4 == 0 else ""), "en", "s", 1, 5) for i in range(120)]
    passage = say(30)
    rows += [(200, rows[1][1], "en", "s", 1, 5), (201, None, None, None, None, None), (202, "", "en", "s", 0, 5), (203, f"{passage} {say(20)}", "en", "s", 1, 5),
             (None, say(), "en", "s", 1, 5), (204, f"{say()} jo.doe7@mail.example.com", "en", "s", 1, 5), (205, "long " * 50_000 + say(), "en", "s", 1, 5), rows[2]]
    schema = "doc_id bigint, text string, lang string, source string, n_chars int, token_ids int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 100)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    got = {r["doc_id"]: r for r in out.collect()}
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids", "decoded_text"]
    clean = {i for i in range(120) if i % 4}
    assert clean <= got.keys() and not got.keys() & {0, 4, 116, 200, 203} and {None, 204, 205} <= got.keys() and len({201, 202} & got.keys()) == 1
    assert all(got[i]["text"] == rows[i][1] and got[i]["token_ids"] for i in clean)
    assert "@" in got[204]["text"] and "jo.doe7" not in got[204]["text"]
