"""Tests for SentencePiece encoding: token IDs against the reference library, and token spans."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallyhouse.llm import queries
from tallyhouse.llm.pieces.encoding import PieceModel, decode_ids, encode_texts
from tests.helpers import make_df, rows, sorted_rows
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    get_physical_plan,
    generate_prose,
    sha256,
    read_sample_rows,
)

FRAGMENTS = [
    *(
        "a",
        "The",
        " ",
        "  ",
        "\t",
        "\n",
        "\0",
        "\x01",
        "\xa0",
        "　",
        "​",
        "▁",
        "<s>",
        "12",
    ),
    *("é", "é", "ﬁ", "Ⅷ", "ｶﾞ", "㍿", "¨", "ﷺ", "😀", "🫠", "�", "<0x41>"),
]


@pytest.fixture(scope="module")
def plain():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def field(field_number, payload):
    """Encode a length-delimited protobuf field. Append it to a model to add or override values."""
    length_varint = [
        len(payload) & 0x7F | 0x80,
        len(payload) >> 7 & 0x7F | 0x80,
        len(payload) >> 14,
    ]
    return bytes([field_number << 3 | 2, *length_varint]) + payload


def user_symbols(*symbols):
    return b"".join(
        field(1, field(1, symbol.encode()) + b"\x18\x04") for symbol in symbols
    )


# Trainer option that treats the whitespace marker as a word suffix instead of a prefix.
WHITESPACE_SUFFIX_SPEC = field(2, b"\xc0\x01\x01")

# Synthetic vocabulary with no byte fallback, so most characters are out of vocabulary.
TINY_MODEL = field(1, field(1, b"<unk>") + b"\x18\x02") + b"".join(
    field(1, field(1, piece.encode()))
    for piece in ("▁", "a", "▁a", "The", "é", "1", "f", "i")
)


def with_normalization_rule(model_proto, rule_name, **flags):
    """Return the serialized model with a built-in normalization rule and the same vocabulary."""
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True, **flags
    )
    return model_proto + field(3, normalizer.serialized_normalizer_spec())


def sample_piece_coverage(model_proto):
    """Yield (random text, text covered by its spans), asserting token IDs match SentencePiece."""
    model = PieceModel(model_proto)
    processor = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(0)
    for _ in range(2_000):
        text = "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))
        ids, starts, ends = model.encode(text.encode())
        assert ids.tolist() == processor.encode(text), ascii(text)
        yield text, "".join(
            text.encode()[a:b].decode() for a, b in zip(starts, ends, strict=True)
        )


def get_piece_surfaces(model_proto, text):
    _, starts, ends = PieceModel(model_proto).encode(text.encode())
    return [
        text.encode()[start:end].decode()
        for start, end in zip(starts, ends, strict=True)
    ]


def test_sample_encodings_match_sentencepiece(spark, sample_dir, plain):
    processor = SentencePieceProcessor(model_proto=plain)
    expected = []
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = processor.encode(doc["text"] or "")
        digests = sha256(",".join(map(str, ids))), sha256(processor.decode(ids))
        expected.append((doc["doc_id"], len(ids), *digests))
    result = queries.piece_encodings(spark, sample_dir)
    assert sorted_rows(result) == sorted(expected)
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize(
    "rules, add_space, squeeze",
    [
        (None, True, False),
        ("nmt_nfkc", True, True),
        ("nfkc_cf", False, False),
        ("nfkc", True, True),
    ],
)
def test_random_texts_match_sentencepiece_with_contiguous_spans(
    plain, rules, add_space, squeeze
):
    flags = {"add_dummy_prefix": add_space, "remove_extra_whitespaces": squeeze}
    model_proto = with_normalization_rule(plain, rules, **flags) if rules else plain
    for text, covered_text in sample_piece_coverage(model_proto):
        assert covered_text in text if rules else covered_text == text


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize(
    "option",
    [
        user_symbols("ﬁ12", "Ⅷ", "Ⅷa"),
        user_symbols("a  ", "  The", "12   "),
        WHITESPACE_SUFFIX_SPEC,
    ],
    ids=["user_symbols", "user_symbols_with_spaces", "space_last"],
)
def test_model_options_match_sentencepiece(plain, option, squeeze):
    flags = {"add_dummy_prefix": True, "remove_extra_whitespaces": squeeze}
    for text, covered_text in sample_piece_coverage(
        with_normalization_rule(plain + option, "nmt_nfkc", **flags)
    ):
        assert covered_text in text


def test_consecutive_unknown_characters_merge_into_one_piece():
    assert get_piece_surfaces(TINY_MODEL, "a 😀🫠é") == ["a", " ", "😀🫠", "é"]
    for text, covered_text in sample_piece_coverage(TINY_MODEL):
        assert covered_text in text


def test_span_offsets_refer_to_original_text(plain):
    assert get_piece_surfaces(plain, "Hello  é🫠") == [
        "Hello",
        " ",
        " é",
        "",
        "",
        "",
        "🫠",
    ]
    nfkc_proto = with_normalization_rule(
        plain, "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
    )
    assert get_piece_surfaces(nfkc_proto, "  ﬁne \t ｃａｆé ") == [
        "ﬁne",
        " \t ｃａｆé",
    ]


def test_edge_case_rows_round_trip(spark, plain):
    texts = [None, "", " ", "same", "same", "\0😀\n", generate_prose(1, 100_000)]
    model = PieceModel(plain)
    decoded = decode_ids(
        encode_texts(with_conflicting_columns(documents(spark, texts)), model), model
    )
    assert sorted_rows(decoded, "doc_id", "decoded") == [
        (i, t or "") for i, t in enumerate(texts)
    ]
    null_ids_df = make_df(spark, [(None,), ([None],)], "ids array<int>")
    assert rows(decode_ids(null_ids_df, model), "decoded") == [("",), ("",)]
    assert encode_texts(documents(spark, []), model).count() == 0
