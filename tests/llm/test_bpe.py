"""Test chunked BPE against whole-text encoding by the ``tokenizers`` library."""

import json
from collections import Counter
from functools import cache
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reachmark.llm.bpe import decode_documents, encode_documents, split_chunks
from reachmark.llm.texts import Texts
from reachmark.llm.tokenizing import TOKEN_DTYPE, BatchTokenizer
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    tokenizer_file,
)

MODELS = ["word_bpe_49k", "byte_bpe_50k"]
EDGE_CASE_FRAGMENTS = [
    *"aAé Σ'.,!|<\n\t\r1 \u0085 　́\x1c²",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def both(model: str) -> tuple[BatchTokenizer, Tokenizer]:
    return BatchTokenizer(tokenizer_file(model)), Tokenizer.from_file(
        tokenizer_file(model)
    )


def encode_to_bytes(model: str, text: str | None) -> bytes:
    ids = both(model)[1].encode(text or "", add_special_tokens=False).ids
    return np.array(ids, TOKEN_DTYPE).tobytes()


@pytest.mark.parametrize("model", MODELS)
@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_batch_encoding_matches_reference_tokenizer(model, texts):
    encoded = both(model)[0].encode(Texts.of(pa.array(texts, pa.string())))
    assert encoded.by_text().to_list() == [
        encode_to_bytes(model, text) for text in texts
    ]


def test_byte_level_model_uses_fast_path_for_plain_words():
    tokenizer = BatchTokenizer(tokenizer_file(MODELS[1]))
    words = [
        f" {stem}{'s' * n}"
        for stem in ("word", "Größe", "слово", "言葉")
        for n in range(300)
    ]
    text = "".join([*words[:70], " 3rd", *words[70:], " can't"])
    with patch.object(
        tokenizer, "_encode_each", wraps=tokenizer._encode_each
    ) as fallback:
        encoded = tokenizer.encode(Texts.of(pa.array([text])))
    assert [call.args[0].to_pylist() for call in fallback.call_args_list] == [
        [b" 3rd", b" can't"]
    ]
    assert encoded.by_text().to_list() == [encode_to_bytes(MODELS[1], text)]


def test_every_bmp_character_within_word_matches_reference_tokenizer():
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    text = "".join(f" a{character}s" for character in characters)
    encoded = both(MODELS[1])[0].encode(Texts.of(pa.array([text])))
    assert encoded.by_text().to_list() == [encode_to_bytes(MODELS[1], text)]


@pytest.mark.parametrize("change", ["normalizer", "added word", "merge over the fence"])
def test_falls_back_to_full_tokenizer_when_fast_path_would_differ(tmp_path, change):
    config = json.loads(both(MODELS[1])[1].to_str())
    if change == "normalizer":
        config["normalizer"] = {"type": "NFD"}
    elif change == "added word":
        config["added_tokens"][0]["content"] = "ell"
    else:
        config["model"]["vocab"]["oÿ"] = len(config["model"]["vocab"])
        config["model"]["merges"].insert(0, ["o", "ÿ"])
    reference = Tokenizer.from_str(json.dumps(config))
    text = "Say hello über alles"
    reference.save(path := str(tmp_path / "model.json"))
    ids = (
        BatchTokenizer(path)
        .encode(Texts.of(pa.array([text])))
        .ids.data.view(TOKEN_DTYPE)
    )
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "model, chunk_bytes", [(MODELS[0], 1024), (MODELS[0], 6), (MODELS[1], 6)]
)
def test_chunked_encoding_matches_whole_text_encoding(spark, model, chunk_bytes):
    documents = make_edge_case_documents()
    path = tokenizer_file(model)
    result = encode_documents(
        create_documents_df(spark, documents), path, chunk_bytes, decode=True
    )
    expected = Counter()
    for doc_id, text in documents:
        ids = np.frombuffer(encode_to_bytes(model, text), TOKEN_DTYPE)
        decoded = both(model)[1].decode(ids.tolist(), skip_special_tokens=False)
        expected[doc_id, len(ids), ids.tobytes(), decoded] += 1
    for decoded in result, decode_documents(result, path):
        assert (
            to_multiset(decoded, "doc_id", "n_tokens", "token_ids", "decoded")
            == expected
        )


def test_reuses_chunks_of_shared_passage_at_any_offset(spread_spark):
    passage = generate_text(1, 3000)
    documents = [
        (1, passage),
        (2, f"{generate_text(2, 33)} {passage} {generate_text(3, 9)}"),
        (3, generate_text(4, 3000)),
    ]
    result = encode_documents(
        create_documents_df(spread_spark, documents), tokenizer_file(MODELS[0]), 256
    )
    rows = {row.doc_id: row for row in result.collect()}
    assert rows[2].n_reused >= rows[1].n_chunks - 3 > 20
    assert rows[3].n_reused == 0
    assert all(
        rows[doc_id].token_ids == encode_to_bytes(MODELS[0], text)
        for doc_id, text in documents
    )


def test_chunking_is_independent_of_adjacent_texts():
    texts = [generate_text(seed, 40) for seed in range(50)]
    chunks_per_text = [
        split_chunks(Texts.of(pa.array([text])), 16)[0].to_list() for text in texts
    ]
    assert split_chunks(Texts.of(pa.array(texts)), 16)[0].to_list() == sum(
        chunks_per_text, []
    )


def test_rejects_model_whose_tokens_cross_word_boundaries(tmp_path):
    config = json.loads(both(MODELS[0])[1].to_str()) | {"pre_tokenizer": None}
    (tmp_path / "model.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across words"):
        BatchTokenizer(str(tmp_path / "model.json"))


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, documents):
    path = tokenizer_file(MODELS[0])
    result = decode_documents(
        encode_documents(create_documents_df(spark, documents), path), path
    )
    assert to_multiset(result, "n_tokens", "decoded") == Counter(
        [(0, "")] * len(documents)
    )
