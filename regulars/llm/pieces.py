"""SentencePiece encoding and decoding of DataFrames, using transducers built from a model file.

Both are narrow transformations: the model file is broadcast, and each task compiles it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import releases_memory, chunk_slices
from regulars.llm.documents import sanitize_text
from regulars.llm.transducers import Decoder, Encoder, parse_model


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids``, the SentencePiece ids of the full text without BOS or EOS tokens.

    ``model_path`` is a unigram or BPE model file, read only on the driver. Rows are encoded
    independently, including duplicates, and a null or empty text has no ids. Ties between paths
    go to the one with the longer last piece. An existing ``piece_ids`` is replaced and other
    columns pass through; empty input gives empty output. A very long text, even without spaces,
    needs memory only for the text and its ids, about 30 bytes for each.
    """
    model = _broadcast_model(docs, model_path)

    @F.arrow_udf("array<int>")
    @releases_memory
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or Encoder(model.value)
            yield from encoder.encode(texts)

    return docs.withColumn("piece_ids", encode(sanitize_text()))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the normalised original text decoded from ``piece_ids``.

    A null list decodes to an empty string. Control ids are skipped, null and out-of-range ids map
    to the unknown piece, and invalid UTF-8 bytes become U+FFFD. An existing ``decoded`` is
    replaced and other columns pass through.
    """
    model = _broadcast_model(encoded, model_path)

    @F.arrow_udf("string")
    @releases_memory
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = None
        for id_lists in batches:
            decoder = decoder or Decoder(model.value)
            yield from (
                decoder.decode(id_lists[chunk]) for chunk in chunk_slices(len(id_lists))
            )

    return encoded.withColumn("decoded", decode(F.coalesce("piece_ids", F.array())))


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode like :func:`encode_pieces` and check that the ids decode back to the text.

    The check adds or replaces ``round_trip``. Encoding and decoding run in one task, so the ids
    are sent to the JVM once and the decoded text stays in Python.
    """
    model = _broadcast_model(docs, model_path)

    @F.arrow_udf("piece_ids array<int>, round_trip boolean")
    @releases_memory
    def encode_and_compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = decoder = None
        for texts in batches:
            encoder = encoder or Encoder(model.value)
            decoder = decoder or Decoder(model.value)
            for chunk, ids in zip(
                chunk_slices(len(texts)), encoder.encode(texts), strict=True
            ):
                matches = pc.equal(decoder.decode(ids), texts[chunk])
                yield pa.StructArray.from_arrays(
                    [ids, matches], ["piece_ids", "round_trip"]
                )

    result = encode_and_compare(sanitize_text())
    return docs.withColumns(
        {name: result[name] for name in ("piece_ids", "round_trip")}
    )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    model_bytes = Path(model_path).read_bytes()
    parse_model(model_bytes)
    return df.sparkSession.sparkContext.broadcast(model_bytes)
