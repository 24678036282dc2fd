import itertools
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from histolake.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, read_ranks
from histolake.llm.queries import BYTE_RANKS_FILE, tokenizer_file
from histolake.llm.transducer import BpeTransducer, Utf8StreamDecoder, stream_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    public_encoding,
    table,
)


@pytest.fixture(scope="module")
def transducer() -> BpeTransducer:
    return BpeTransducer(read_ranks(tokenizer_file(BYTE_RANKS_FILE)), most_arcs=300)


@pytest.fixture(scope="module")
def codec(spark) -> ByteBpe:
    return ByteBpe(spark, tokenizer_file(BYTE_RANKS_FILE))


@settings(deadline=None, max_examples=300)
@given(
    st.one_of(st.text("aeinrst", min_size=1), st.text("-=.*", min_size=1, max_size=200))
)
def test_transducer_matches_tiktoken_despite_arc_cache_eviction(transducer, piece):
    assert transducer.encode(piece.encode()) == public_encoding().encode_ordinary(piece)


@pytest.mark.parametrize("seed", range(8))
def test_transducer_handles_arbitrary_ranks_with_unmergeable_tokens(seed):
    rng = random.Random(seed)
    words = [
        bytes(word)
        for size in range(2, 9)
        for word in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(words[:28], 14)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder = BpeTransducer(ranks)
    assert all(
        encoder.encode(word) == reference.encode_ordinary(word.decode())
        for word in words
    )


def test_emits_tokens_with_bounded_lookahead(transducer):
    piece = "".join(filter(str.isalpha, generate_prose(1, 300)))
    expected = public_encoding().encode_ordinary(piece)
    for stop in range(0, len(piece), 97):
        emitted, pending = transducer.run(piece[:stop].encode())
        assert emitted == expected[: len(emitted)] and len(pending) <= 5


@given(
    st.lists(st.one_of(st.text().map(str.encode), st.binary(max_size=4))),
    st.integers(1, 5),
)
def test_streaming_decode_matches_one_shot_decode(parts, chunk_size):
    content = b"".join(parts)
    chunks = [content[i : i + chunk_size] for i in range(0, len(content), chunk_size)]
    assert "".join(stream_text(chunks)) == content.decode(errors="replace")


def test_decoder_buffers_incomplete_utf8_sequences():
    decoder = Utf8StreamDecoder()
    assert [decoder.feed(bytes([byte])) for byte in "a😀".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
    ]
    assert (decoder.feed(b"\xe2\x82"), decoder.finish()) == ("", "�")


@pytest.mark.parametrize(
    "name, pattern",
    [(BYTE_RANKS_FILE, SPLIT_PATTERN), ("byte_bpe_multi_50k.tiktoken", r"\S+ ?|\s+")],
)
def test_column_encoding_matches_tiktoken(spark, name, pattern):
    rng = random.Random(0)
    fragments = [*"  \n\t'sdl1.é漢😀  \x85\x1c 　«—", "'re", "the"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(0, 100_000, "vo"),
        generate_prose(0, 500, "zh"),
        *random_texts,
    ]
    ranks = read_ranks(tokenizer_file(name))
    reference = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    round_trip_col = ByteBpe(spark, tokenizer_file(name), pattern).round_trip("text")
    actual = dict(
        documents(spark, enumerate(texts)).select("doc_id", round_trip_col).collect()
    )
    for doc_id, text in enumerate(texts):
        assert tuple(actual[doc_id]) == (
            reference.encode_ordinary(text or ""),
            text or "",
        )


def test_invalid_ids_and_bytes_decode_to_replacement_characters(spark, codec):
    lead_byte_id = public_encoding().encode_single_token(b"\xc3")
    token_id_lists = [[15496, 995], None, [], [64, None, -1, 10**9], [lead_byte_id]]
    df = table(spark, enumerate(token_id_lists), "doc_id bigint, ids array<int>")
    actual = dict(df.select("doc_id", codec.decode("ids")).collect())
    assert actual == dict(enumerate(["Hello world", "", "", "a" + "�" * 3, "�"]))
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8 = unhex(lit("61FF62")).cast("string")
    assert (
        spark.range(1).select(codec.decode(codec.encode(invalid_utf8))).first()[0]
        == "a�b"
    )


def test_empty_table(spark, codec):
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []
