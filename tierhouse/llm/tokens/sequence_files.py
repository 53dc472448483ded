"""File format for packed token sequences: an Arrow IPC stream of fixed-size lists.

Each row is one training sequence. Documents are concatenated without padding and may span rows;
only the last row of a file is padded.

========================  ======================================================================
``input_ids``             ``sequence_length`` unsigned ids, 16-bit if the vocabulary fits
``attention_mask``        ``sequence_length`` booleans, false for padding
``documents``             the ``doc_id`` and ``n_tokens`` of each document that ends in the row
========================  ======================================================================

Every batch in a file except the last has the same row count, allowing constant-time row lookup.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierhouse.llm.common.arrays import lengths_to_offsets, to_lists

DOCUMENT_TYPE = pa.struct({"doc_id": pa.int64(), "n_tokens": pa.int64()})


@dataclass(frozen=True)
class SequenceLayout:
    """Configuration for packing tokens into fixed-length sequences.

    Attributes:
        end_id: End-of-document token id, appended to every document.
        pad_id: Token id used to pad the last sequence of a file.
        sequence_length: Number of tokens per sequence.
        batch_rows: Number of sequences per record batch.
    """

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2_048
    batch_rows: int = 256

    def schema(self, vocabulary_size: int) -> pa.Schema:
        """Return the Arrow schema of a sequence file."""
        fits_16_bits = max(vocabulary_size - 1, self.end_id, self.pad_id) < 1 << 16
        id_type = pa.uint16() if fits_16_bits else pa.uint32()
        return pa.schema(
            {
                "input_ids": pa.list_(id_type, self.sequence_length),
                "attention_mask": pa.list_(pa.bool_(), self.sequence_length),
                "documents": pa.list_(DOCUMENT_TYPE),
            }
        )

    def pack(
        self,
        encoded_batches: Iterable[tuple[pa.Array, pa.ListArray]],
        schema: pa.Schema,
    ) -> Iterator[pa.RecordBatch]:
        """Pack ``(document ids, token ids per document)`` batches into one file's record batches."""
        batch_tokens = self.sequence_length * self.batch_rows
        ids = np.empty(0, np.int32)
        documents = pa.array([], DOCUMENT_TYPE)
        doc_ends = np.empty(0, np.int64)
        for doc_ids, tokens in encoded_batches:
            lengths = tokens.value_lengths().to_numpy().astype(np.int64)
            new_documents = pa.StructArray.from_arrays(
                [doc_ids, lengths + 1], type=DOCUMENT_TYPE
            )
            documents = pa.concat_arrays([documents, new_documents])
            doc_ends = np.append(doc_ends, len(ids) + np.cumsum(lengths + 1))
            terminated_ids = np.insert(
                tokens.flatten().to_numpy(), np.cumsum(lengths), self.end_id
            )
            ids = np.append(ids, terminated_ids)
            while len(ids) >= batch_tokens:
                n_docs = np.searchsorted(doc_ends, batch_tokens, side="right")
                yield self._batch(
                    ids[:batch_tokens], documents[:n_docs], doc_ends[:n_docs], schema
                )
                ids = ids[batch_tokens:]
                documents = documents[n_docs:]
                doc_ends = doc_ends[n_docs:] - batch_tokens
        if len(ids):
            yield self._batch(ids, documents, doc_ends, schema)

    def _batch(
        self,
        ids: np.ndarray,
        documents: pa.Array,
        doc_ends: np.ndarray,
        schema: pa.Schema,
    ) -> pa.RecordBatch:
        length = self.sequence_length
        padded = np.pad(ids, (0, -len(ids) % length), constant_values=self.pad_id)
        row_offsets = np.arange(0, len(padded) + 1, length)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), length
            ),
            to_lists(documents, np.searchsorted(doc_ends, row_offsets, side="right")),
        ]
        return pa.record_batch(columns, schema=schema)


def unpack(source: pa.NativeFile) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Stream a file's documents as ``(document ids, token ids, offsets)`` batches."""
    ids = np.empty(0, "<u4")
    for batch in pa.ipc.open_stream(source):
        unpadded_length = batch["attention_mask"].flatten().true_count
        ids = np.append(ids, batch["input_ids"].flatten().to_numpy()[:unpadded_length])
        documents = batch["documents"].flatten()
        offsets = lengths_to_offsets(documents.field("n_tokens").to_numpy())
        yield documents.field("doc_id"), ids[: offsets[-1]], offsets
        ids = ids[offsets[-1] :]


class SequenceFile:
    """Random-access sequence reader for training. Reads are zero-copy for memory-mapped files."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._batches = list(pa.ipc.open_stream(source))
        self._rows = range(sum(batch.num_rows for batch in self._batches))

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of one sequence's token ids and attention mask."""
        batch_index, row_index = divmod(self._rows[index], self._batches[0].num_rows)
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )
