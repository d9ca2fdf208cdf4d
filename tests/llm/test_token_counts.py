"""Token counts equal those of the vocabulary's own library."""

import os
import random

import pytest
import sentencepiece

from roadrisk.llm.token_counts import count_tokens, document_token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

ODD = ["", None, " ", "   ", " a", "a  b   c    ", "tabs\tand\n\nlines \n", "<s> </s> <unk> <0x0A>",
       "▁literal▁mark", "日本語 ñandú 🙂🙂 ½ ﬁ", "a" * 3000, "ab" * 700 + "c", " " * 90 + "x",
       "nul\x00byte", "no-break space"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_counts_match_library(spark, library):
    rng = random.Random(7)
    texts = ODD + ODD[:4] + ["".join(rng.choice("aabbcdeth  ing.") for _ in range(rng.randint(1, 200)))
                             for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, MODEL).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "")))
                   for i, t in enumerate(texts)}


def test_extra_columns_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (None, "a b", 2)],
                                 "doc_id bigint, text string, n_tokens int")
    assert [tuple(r) for r in count_tokens(docs, MODEL).collect()] == [(None, 3, 2)] * 2
    assert count_tokens(docs.limit(0), MODEL).count() == 0


def test_documents(spark, sf_small, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in document_token_counts(spark, sf_small, MODEL, window=500).collect():
        assert row.n_tokens == len(library.encode(texts[row.doc_id]))
        assert row.over_limit == (row.n_tokens > 500)
