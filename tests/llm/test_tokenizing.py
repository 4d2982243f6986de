"""Test the encoder, decoder and counting transducer against the ``tokenizers`` library."""

import json
import random
from functools import cache
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starsift.llm import bpe, count_transducer
from starsift.llm.bpe import Decoder, Encoder, decode_documents, encode_documents
from starsift.llm.count_transducer import CountTransducer, State
from starsift.llm.merges import MergeList
from starsift.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER, tokenizer_path
from starsift.llm.token_counts import count_tokens, prefix_scan, build_state_maps
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, prose
from tests.support import assert_same_rows, rows_of, make_df

TOKENIZERS = [TRAINING_TOKENIZER, COUNTING_TOKENIZER]
COMMON_FRAGMENTS = [
    *"''  \n\t\r\x1c\x85\xa0.!<|19²İßé\u201c",
    "s",
    "t",
    "re",
    "v",
    "e",
    "l",
    "ll",
]
COMMON_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|endof", "'S", "The", "ing"]
UNUSUAL_FRAGMENTS = [
    *"ΣςЖ中 \u3000\u0301\u200b\U0001f600\u0663\u2167\U00010d50\u1c89",
    "\u1100",
    "\u1161",
]
TEXTS = [
    random_text(n, COMMON_FRAGMENTS + UNUSUAL_FRAGMENTS * (n % 2), 30)
    for n in range(3_000)
]
TEXTS += [
    prose(1, 3_000).replace(" ", ""),
    "a" * 4_001,
    "=" * 3_000,
    " " * 999,
    "ha" * 2_000,
]


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def merges(name):
    return MergeList(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoding_and_decoding_match_reference(name, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 100)
    encoder = Encoder(merges(name))
    decoder = Decoder(merges(name))
    texts = [*TEXTS, " \n".join(TEXTS), prose(2, 60_000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == reference_token_ids(name, text), repr(text)
        assert decoder.decode(ids) == library(name).decode(
            ids.tolist(), skip_special_tokens=False
        )
    assert encoder.encode([]) == [] and len(encoder) <= 100


def test_merge_chain_requires_full_lookahead():
    config = json.loads(
        Path(tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    chain = ["ef", "de", "cd", "bc", "ab"]
    symbols = [token for token in config["model"]["vocab"] if len(token) == 1]
    config["model"]["vocab"] = {token: n for n, token in enumerate(symbols + chain)}
    config["model"]["merges"] = [list(pair) for pair in chain]
    merge_list = MergeList(json.dumps(config))
    assert merge_list.lookahead() == 6
    assert merge_list.merge(b"abcde")[0] != merge_list.merge(b"abcdef")[0]
    encoder = Encoder(merge_list)
    for seed in range(300):
        word = (
            random_text(seed, ["abcdef", "abcde", "bcd", "a", "f"], 30).encode() + b"a"
        )
        assert list(encoder.stream_word(word)) == merge_list.merge(word)


def test_decoder_reassembles_split_characters_and_replaces_invalid_utf8():
    decoder = Decoder(merges(COUNTING_TOKENIZER))
    ids = reference_token_ids(COUNTING_TOKENIZER, "a\U0001f9ea中")
    assert "".join(decoder.stream([token] for token in ids)) == "a\U0001f9ea中"
    for seed in range(200):
        ids = random.Random(seed).choices([*range(256), 10**6], k=12)
        text = "".join(decoder.stream([ids[:5], ids[5:]]))
        assert text == library(COUNTING_TOKENIZER).decode(ids)


def test_document_encoding_and_decoding_match_reference(spark):
    path = tokenizer_path(TRAINING_TOKENIZER)
    rows = list(enumerate(TEXTS[:50])) + EDGE_CASE_ROWS
    encoded_df = encode_documents(documents(spark, rows), path, decode=True)
    expected = [
        (doc_id, reference_token_ids(TRAINING_TOKENIZER, text)) for doc_id, text in rows
    ]
    decode = library(TRAINING_TOKENIZER).decode
    assert_same_rows(
        encoded_df,
        [(*row, decode(row[1], skip_special_tokens=False)) for row in expected],
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path(COUNTING_TOKENIZER)
    rows = list(enumerate(TEXTS[:50])) + EDGE_CASE_ROWS
    decoded_df = decode_documents(encode_documents(documents(spark, rows), path), path)
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])


def test_readable_mode_decodes_end_of_word_markers_as_spaces(spark):
    ids = [*reference_token_ids(TRAINING_TOKENIZER, "Déjà  vu!"), None, 10**6]
    encoded_df = make_df(
        spark, "doc_id bigint, ids array<int>", [(1, ids), (2, None), (3, [])]
    )
    path = tokenizer_path(TRAINING_TOKENIZER)
    decoded_df = decode_documents(encoded_df.coalesce(1), path, readable=True)
    assert_same_rows(decoded_df, [(1, "déjà vu ! "), (2, ""), (3, "")])


def test_transducer_counts_match_reference_with_cache_eviction(monkeypatch):
    monkeypatch.setattr(count_transducer, "MAX_TRANSITIONS", 4_000)
    transducer = CountTransducer(merges(COUNTING_TOKENIZER))
    for text, (state, n_emitted) in zip(
        TEXTS, transducer.run([State()] * len(TEXTS), TEXTS)
    ):
        assert n_emitted + transducer.finish(state) == len(
            reference_token_ids(COUNTING_TOKENIZER, text)
        ), repr(text)
        assert len(state.open_bytes) < 400


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_prefix_scan_matches_sequential_run_on_each_prefix(size):
    transducer = CountTransducer(merges(COUNTING_TOKENIZER))
    splits = [
        (text, start) for text in TEXTS[:200] for start in range(0, len(text), size)
    ]
    state_maps = build_state_maps(
        transducer,
        [text[start : start + size] for text, start in splits],
        [start for _, start in splits],
    )
    expected = transducer.run(
        [State()] * len(splits), [text[: start + size] for text, start in splits]
    )
    assert [
        (prefix.exit, prefix.n_tokens) for prefix in prefix_scan(transducer, state_maps)
    ] == expected


@pytest.mark.parametrize(
    "pieces",
    [
        [chr(0x4E00 + 37 * n) for n in range(60)],
        ["one,", "two,"],
        [*"QUJDeHl6MTIz0189+/"],
    ],
    ids=["chinese", "commas", "base64"],
)
def test_text_without_spaces_has_small_state_maps(pieces):
    transducer = CountTransducer(merges(COUNTING_TOKENIZER))
    text = "".join(random.Random(0).choices(pieces, k=60_000))
    offsets = range(0, len(text), 1_000)
    state_maps = build_state_maps(
        transducer, [text[start : start + 1_000] for start in offsets], offsets
    )
    assert max(len(state_map.head) for state_map in state_maps[1:]) < 50
    last = prefix_scan(transducer, state_maps)[-1]
    assert last.n_tokens + transducer.finish(last.exit) == len(
        reference_token_ids(COUNTING_TOKENIZER, text)
    )


@pytest.mark.parametrize("sizes", [(), (5, 23)])
def test_document_token_counts_match_reference(spark, sizes):
    rows = list(enumerate(TEXTS[-60:])) + EDGE_CASE_ROWS
    counts_df = count_tokens(
        documents(spark, rows), tokenizer_path(COUNTING_TOKENIZER), *sizes
    )
    assert_same_rows(
        counts_df.drop("running_tokens"),
        [
            (
                doc_id,
                len((text or "").encode()),
                len(reference_token_ids(COUNTING_TOKENIZER, text)),
            )
            for doc_id, text in rows
        ],
    )


def test_transducer_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="standard byte-level"):
        CountTransducer(merges(TRAINING_TOKENIZER))


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    path = tokenizer_path(COUNTING_TOKENIZER)
    assert (
        rows_of(encode_documents(empty_df, path))
        == rows_of(count_tokens(empty_df, path))
        == []
    )
    assert rows_of(decode_documents(encode_documents(empty_df, path), path)) == []
