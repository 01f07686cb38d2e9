import os
import random
from array import array

import pytest
import tiktoken

from sentibar.llm import byte_pairs

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    ranks = byte_pairs.vocabulary(byte_pairs.read_ranks(rank_file)).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_file, library):
    random.seed(3)
    texts = [None, "", " ", "\n\n  x  　 y", "It's we'll 123 4½ ١", "a" * 5000,
             "".join(random.choice("abcd") for _ in range(20000)),
             "emoji \U0001f600\U0001f468‍\U0001f469 café 你好 \u0000\u001c\u0085!",
             "<|endoftext|>"] + ["".join(random.choice("aeilnost  .\néß1")
                                         for _ in range(random.randint(0, 90)))
                                 for _ in range(200)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, token_ids string")
    for row in byte_pairs.encoded_documents(df, rank_file).collect():
        text = row.text or ""
        assert row.token_ids == library.encode_ordinary(text), text[:50]
        assert bytes(row.decoded) == text.encode()


def test_empty_table(spark, rank_file):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.encoded_documents(df, rank_file).count() == 0


def test_merges_equal_the_library_on_long_pieces(rank_file, library):
    random.seed(8)
    words = byte_pairs.vocabulary(byte_pairs.read_ranks(rank_file))
    pieces = ["".join(random.choice(letters) for _ in range(size))
              for letters in ("a", "ab", "thean", "aeilnostr", "éß日本")
              for size in (1, 2, 7, 40, 3000)]
    merged = words.merge([piece.encode() for piece in pieces])
    for piece, ids in zip(pieces, merged):
        assert array("i", ids).tolist() == library.encode_ordinary(piece)
    assert words.merge([piece.encode() for piece in reversed(pieces)]) == merged[::-1]
