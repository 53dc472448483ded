"""Test token file round trips against the reference tokenizer."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tierhouse.llm import jobs
from tierhouse.llm.tokens.encoding import TextEncoder, tokenizer_path
from tierhouse.llm.tokens.sequence_files import SequenceFile, SequenceLayout, unpack
from tierhouse.llm.tokens.token_store import read_tokens, write_tokens

FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    " ",
    "́",
    "Σ",
    "a",
    "Word",
    "'s",
    "~",
    ".",
    "12",
]


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request):
    path = tokenizer_path(request.param)
    return TextEncoder(path, remembered_words=50), Tokenizer.from_file(path)


@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text()).map(
            "".join
        )
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizers, texts):
    encoder, tokenizer = tokenizers
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@given(
    st.lists(
        st.lists(st.lists(st.integers(0, 70_000), max_size=14), min_size=1, max_size=4)
    )
)
def test_packing_round_trips_across_row_and_batch_boundaries(chunks):
    layout = SequenceLayout(end_id=1, sequence_length=3, batch_rows=2)
    schema = layout.schema(vocabulary_size=70_001)
    sink = pa.BufferOutputStream()
    encoded = [
        (pa.array(range(len(docs))), pa.array(docs, pa.list_(pa.int32())))
        for docs in chunks
    ]
    with pa.ipc.new_stream(sink, schema) as writer:
        for batch in layout.pack(encoded, schema):
            writer.write_batch(batch)
    unpacked = [
        document.tolist()
        for _, ids, offsets in unpack(pa.BufferReader(sink.getvalue()))
        for document in np.split(ids, offsets)[1:-1]
    ]
    assert unpacked == [[*ids, 1] for docs in chunks for ids in docs]


def test_edge_case_rows_round_trip_in_id_order_and_sequences_are_zero_copy(
    spark, odd_docs, tokenizers, tmp_path, as_if_large
):
    (encoder, tokenizer), store_dir = tokenizers, tmp_path / "a store"
    layout = SequenceLayout(end_id=1, sequence_length=64, batch_rows=8)
    manifest = sorted(write_tokens(odd_docs, str(store_dir), encoder, layout).collect())
    stored = read_tokens(spark, str(store_dir)).orderBy("start").collect()
    expected = [
        (row.doc_id, [*reference_token_ids(tokenizer, row.text), 1])
        for row in odd_docs.collect()
    ]
    assert sorted(((row.doc_id, row.ids) for row in stored), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id or 0 for row in stored] == sorted(
        row.doc_id or 0 for row in stored
    )
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]

    assert len(manifest) > 1
    token_stream = []
    for entry in manifest:
        mmap_buffer = pa.memory_map(str(store_dir / entry.file)).read_buffer()
        sequences = SequenceFile(pa.BufferReader(mmap_buffer))
        assert len(sequences) == entry.n_sequences
        for ids, mask in sequences:
            assert len(ids) == len(mask) == 64
            for address in (ids.ctypes.data, mask.buffers()[1].address):
                assert 0 <= address - mmap_buffer.address < mmap_buffer.size
            token_stream += ids[mask.to_pylist()].tolist()
    assert token_stream == [token for row in stored for token in row.ids]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    spark, no_docs, tokenizers, tmp_path
):
    arguments = (
        no_docs,
        str(tmp_path / "store"),
        tokenizers[0],
        SequenceLayout(end_id=1),
    )
    assert write_tokens(*arguments).isEmpty()
    assert read_tokens(spark, str(tmp_path / "store")).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(*arguments)


def test_job_reports_checksum_for_every_document(spark, data_dir, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    start = 0
    for row in corpus.sort_values("doc_id").itertuples():
        ids = np.array([*reference_token_ids(tokenizer, row.text), 1], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(jobs.token_file_checksums(spark, data_dir).collect()) == expected
