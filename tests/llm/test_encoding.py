"""Encoding and decoding against the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazardlake.llm import bpe
from hazardlake.llm.jobs import vocabulary


@pytest.fixture(scope="module")
def both():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.BoundaryTokenizer(vocabulary()), Tokenizer.from_file(path)


def agree(both, texts):
    own, reference = both
    got = own.encode(pa.array(texts, pa.string()))
    want = [reference.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert got.to_pylist() == want
    assert bpe.decode_ids(got, vocabulary()).to_pylist() == [reference.decode(i, skip_special_tokens=False) for i in want]


def test_odd_texts(both):
    agree(both, [None, "", " ", "It's 12½ Ünïcode!!", "ΣΑΣ İ ſt", "a<|endoftext|>b <|startoftext|>", "<|x", "\x00\x1c\x85 \xa0", "é", "日本 😀👍🏽", "word, " * 20_000, "x" * 3000])


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(max_size=40), max_size=5))
def test_any_text(both, texts):
    agree(both, texts)


def test_certain_cuts_stand_in_no_token(both):
    own, _ = both
    (cut,) = own.fragments(["qzxé"])
    assert len(cut) > 1 and "".join(cut) == "qzxÃ©"


def test_columns(spark):
    docs = spark.createDataFrame([(1, "the cat"), (2, None), (2, None)], "doc_id long, text string")
    ids = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary()).alias("ids"))
    rows = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), vocabulary()).alias("text")).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["the</w> cat</w>", "", ""]
    assert rows[1].ids == []
    assert ids.limit(0).count() == 0
