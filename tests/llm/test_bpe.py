"""Byte-pair encoding gives the library's ids and texts."""

import os
import random
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoreline.llm import bpe


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def awkward_texts():
    random.seed(11)
    alphabet = "abcdeaaaaththeinginerr  'sé½ü</w>1ń 日本Ab!.,-—"
    yield from ("".join(random.choices(alphabet, k=random.randint(0, 60))) for _ in range(3000))
    yield from ("a" * n for n in (1, 2, 3, 7, 99, 100, 101, 5000))
    yield from ["x<|endoftext|>y <|startoftext|><|endoftext|>", "<|ENDOFTEXT|> A", "\x00\x1c \x85 b", "the" * 9000, None, ""]


def test_ids_and_texts_equal_the_library(path):
    library, own, texts = Tokenizer.from_file(path), bpe.codec(path), list(awkward_texts())
    for text, ids in zip(texts, own.encode(texts)):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert array("I", ids).tolist() == expected, text
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False), text


def test_only_wrong_proposals_are_merged(path):
    merges = bpe.codec(path).merges
    pieces = [p for p in {"".join(random.choices("theinganrs", k=random.randint(1, 12))) for _ in range(2000)}]
    encoded, merged = merges.encode(pieces)
    assert encoded == [merges.merge_long(p) for p in pieces] == merges.merge(pieces)
    assert merged == sum(merges.propose(p) != ids for p, ids in zip(pieces, encoded)) > 0


def test_tables(spark, odd_documents, path):
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_texts(odd_documents, path, decode=True)
    rows = encoded.withColumn("again", bpe.decoded(F.col("token_ids"), path)).collect()
    texts = dict(odd_documents.select("doc_id", "text").collect())
    assert len(rows) == 9
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert array("I", bytes(row.token_ids)).tolist() == expected
        assert row.decoded == row.again == library.decode(expected, skip_special_tokens=False)
    assert bpe.encode_texts(odd_documents.limit(0), path).count() == 0
