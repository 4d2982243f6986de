"""Test BPE merge replay against tiktoken and a naive encoder, using synthetic texts."""

import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken

from starsift.llm import queries
from starsift.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_to_bytes,
    encode_corpus,
    split_texts,
)
from starsift.llm.merge_replay import Ranks, encode_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows, physical_plan, rows_of, run_sql, make_df

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
PIECES = [
    *"ab the 019 .,-=\n\t\r\x00\x1c\x85\xa0\u2028\u3000éßжя語の한٣²\U0001f600\ufeff",
    *[
        "'s",
        "'ll",
        "'S",
        "   ",
        "e\u0301",
        "<|endoftext|>",
        "\u0558",
        "\U00011de0",
        " nation",
    ],
]


@pytest.fixture(scope="module")
def ranks():
    return Ranks.load(queries.tokenizer_path(queries.MULTILINGUAL_RANKS))


def reference_encoder(vocab, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=vocab, special_tokens={}
    )
    return encoding.encode_ordinary


def naive_bpe_encode(vocab, word):
    parts = [word] if word in vocab else [bytes([byte]) for byte in word]
    while pairs := [
        (vocab[a + b], n) for n, (a, b) in enumerate(pairwise(parts)) if a + b in vocab
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [vocab[part] for part in parts]


@pytest.mark.parametrize("seed", range(40))
def test_merge_replay_matches_naive_bpe_for_any_rank_order(seed):
    rng = random.Random(seed)
    letters = list("abc"[: 1 + seed % 3])
    tokens = sorted(
        {"".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(40)}
    )
    rng.shuffle(tokens)
    vocab = {
        **BYTE_VOCAB,
        **{token.encode(): 256 + rank for rank, token in enumerate(tokens)},
    }
    words = [random_text((seed, index), letters, 30).encode() for index in range(60)]
    expected = [naive_bpe_encode(vocab, word) for word in words]
    assert encode_words(Ranks(vocab), words).to_pylist() == expected


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"(\s)+"])
def test_character_classes_match_tiktoken_for_every_code_point(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    (matches,) = split_texts(pa.array([text.encode()]), pattern).to_pylist()
    assert b"".join(matches) == bytes(reference_encoder(BYTE_VOCAB, pattern)(text))


@pytest.mark.parametrize("shard_bytes", [1, 2**26])
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, ranks, configure, shard_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    long_runs = [
        random_text("long", list("語の한abc"), 100_000),
        "=" * 70_001,
        " " * 9_000 + "x",
    ]
    rows = [
        *enumerate(
            [*(random_text(seed, PIECES, 40) for seed in range(300)), *long_runs]
        ),
        *EDGE_CASE_ROWS,
    ]
    encoded = encode_corpus(documents(spark, rows), ranks, shard_bytes=shard_bytes)
    encode = reference_encoder(ranks.ids)
    assert_same_rows(
        encoded.select("*", decode_to_bytes("ids", ranks)),
        [(doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows],
    )


def test_invalid_token_ids_decode_to_null(spark):
    ranks = Ranks({**BYTE_VOCAB, b"ab": 257})
    id_lists = [[257, 0xC3], [], None, [97, None], [256], [258], [-1]]
    df = make_df(spark, "ids array<int>", [(ids,) for ids in id_lists]).coalesce(1)
    decoded = rows_of(df.select(decode_to_bytes("ids", ranks)))
    assert decoded == [(b"ab\xc3",), (b"",), *5 * [(None,)]]


def test_empty_input_returns_no_rows_and_vocab_requires_all_bytes(spark):
    assert rows_of(encode_corpus(documents(spark, []), Ranks(BYTE_VOCAB))) == []
    with pytest.raises(ValueError, match="256 bytes"):
        Ranks({b"a": 0})


def test_token_digests_match_tiktoken_without_shuffle(spark, ranks, medium_dir):
    encode = reference_encoder(ranks.ids)
    expected = []
    for doc_id, text in rows_of(
        run_sql("SELECT doc_id, text FROM documents", medium_dir)
    ):
        ids = encode(text or "")
        hash_inputs = (",".join(map(str, ids)), text or "")
        expected.append(
            (doc_id, len(ids), *(sha256(s.encode()).hexdigest() for s in hash_inputs))
        )
    digests = queries.byte_token_digests(spark, medium_dir)
    assert "Exchange" not in physical_plan(digests)
    assert_same_rows(digests, expected)
