"""Exact round trips: the range coder, token files, chat formatting; and the pipeline from end to end."""

from __future__ import annotations

import json
import os
import random
import zlib

import numpy as np
import pytest
from corpus import documents, odd_texts, sentences
from hypothesis import given, settings
from hypothesis import strategies as st
from omnibus.llm import chat, range_coder, token_files
from omnibus.session import fresh_dir


@pytest.mark.parametrize("ids", [[], [7], [0, 0, 0], range(70_000), [2**32 - 1, 5] * 9, [3] * 50_000])
def test_coded_ids_come_back(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def test_coder_learns_contexts_and_notices_damage():
    rng = np.random.default_rng(3)
    following = rng.integers(0, 400, (400, 3))
    ids = [0]
    for pick in rng.integers(0, 3, 100_000):  # three ids can follow each: 1.58 bits
        ids.append(int(following[ids[-1], pick]))
    block = range_coder.encode(np.array(ids))
    assert 8 * len(block) / len(ids) < 3  # without the id before, 8.6
    with pytest.raises(ValueError):
        range_coder.decode(block[:-2000] + bytes(2000))


def test_tiny_intervals_around_a_border_are_cut():
    low, high = np.array([2**63 - 9, 5 << 48, 1], np.uint64), np.array([2**63 + 99, (5 << 48) + 9, 2**60], np.uint64)
    assert range_coder._ready(low, high).tolist() == [0, 1]
    assert (low.tolist(), high.tolist()) == ([2**63, 5 << 48, 1], [2**63 + 99, (5 << 48) + 9, 2**60])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_every_document_in_order(spark, name, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", 2000)
    monkeypatch.setattr(token_files, "TASK_CHARS", 60_000)
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = odd_texts() + [sentences(i, 200) for i in range(40)] + ["it's <|endoftext|>, é 12"]
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(documents(spark, texts), path, tokenizer_file)
    rows = sorted(token_files.document_tokens(token_files.read_tokens(spark, path)).collect())
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


PIECES = ["<|im_end|>", "<\\|im_start|>", "[INST]", "[\\\\/INST]", "</s>", "<", "\\", "|", "\n", "user", "é", "<<SYS>>", "s>"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "a b\n<"]), st.lists(st.sampled_from(PIECES)).map("".join))))
def test_formatted_turns_read_back_unchanged(turns):
    formatted, mask = chat.format_turns(turns)
    assert chat.parse_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in mask] == [t for role, t in turns if role == "assistant"]
    assert formatted.count(chat.END) == len(turns)


def test_layouts_become_the_same_turns(spark):
    # Made-up records in the layouts that public instruction data comes in.
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
        {"conversations": [{"value": "hi", "from": "human"}, {"value": "yo", "from": "gpt"}]},
        {"output": "yo", "instruction": "hi", "input": None},
        {"prompt": "hi", "completion": "yo"},
        {"messages": []},
        {"something": "else"},
    ]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(6, None)], "conv_id long, record string")
    rows = {r["conv_id"]: r["formatted"] for r in chat.format_records(df).collect()}
    assert all(chat.parse_turns(rows[i]) == [("user", "hi"), ("assistant", "yo")] for i in range(4))
    assert (rows[4], rows[5], rows[6]) == ("", None, None)


def test_rows_of_turns_are_gathered_in_order(spark):
    turns = [(1, 1, "assistant", None), (1, 0, "user", "é"), (1, 0, "user", "é"), (2, None, None, "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = {r["conv_id"]: chat.parse_turns(r["formatted"]) for r in chat.format_records(chat.gather(df)).collect()}
    assert rows == {1: [("user", "é"), ("user", "é"), ("assistant", "")], 2: [("", "x")]}
    assert chat.format_records(chat.gather(df.limit(0))).collect() == []


def test_pipeline_drops_what_each_stage_should(spark, scratch_dir):
    import corpus_pipeline

    leak = sentences(500, 40)
    texts = [sentences(i, 150) for i in range(80)] + [sentences(3, 150), sentences(90, 80) + leak, "SHOUT!! " * 60, None]
    random.Random(1).shuffle(texts)
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns, docs = docs.columns, stage(spark, docs, scratch_dir)
        assert docs.columns == columns
        left.append(docs.count())
    assert left == [82, 81, 80]
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert sum(r["n_tokens"] for r in rows) == max(r["start"] + r["n_tokens"] for r in rows)


def test_pipeline_judges_rows_without_an_id_or_with_a_shared_one(spark, scratch_dir):
    import corpus_pipeline

    texts = [(None, sentences(1, 150)), (None, "SHOUT!! " * 60), (None, None), (7, sentences(2, 150)), (7, sentences(3, 150)), (7, sentences(3, 150))]
    docs = spark.createDataFrame([(i, t, "en", "a", 1, "x") for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long, size string")
    benchmark = spark.createDataFrame([(1, None)], "item_id long, text string")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        columns, docs = docs.columns, stage(spark, docs, scratch_dir)
        assert docs.columns == columns
    assert sorted(r["text"] for r in docs.collect()) == sorted(sentences(i, 150) for i in (1, 2, 3))
    docs.limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
