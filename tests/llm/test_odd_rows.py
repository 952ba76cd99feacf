"""Every corpus operator takes odd rows and empty tables, and returns each document once."""

from __future__ import annotations

import os

import pytest
from corpus import no_documents, odd_documents
from omnibus.llm import class_model, lines, mixing, passages, personal_data, quality, simhash, token_files


def tokens(documents):
    from omnibus.session import fresh_dir

    path = fresh_dir(documents.sparkSession, "tokens")
    token_files.write_tokens(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.document_tokens(token_files.read_tokens(documents.sparkSession, path))


OPERATORS = {
    "class model": class_model.score,
    "near duplicates": simhash.near_duplicates,
    "tokens": tokens,
    "personal data": personal_data.list_spans,
    "quality": quality.judge,
    "mixing": mixing.plan_copies,
    "passages": passages.remove_repeats,
    "lines": lines.remove_repeated_lines,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_come_back_once_each(spark, name):
    odd = odd_documents(spark)
    found = sorted(-1 if r["doc_id"] is None else r["doc_id"] for r in OPERATORS[name](odd).select("doc_id").collect())
    assert found == [-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 9]


@pytest.mark.parametrize("name", OPERATORS)
def test_no_documents_give_no_rows(spark, name):
    assert OPERATORS[name](no_documents(spark)).collect() == []
