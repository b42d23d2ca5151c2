"""Shuffle-free byte-pair encoding (BPE) and decoding of DataFrames.

All three operators preserve every row and column, including duplicate rows, and overwrite only
their output columns. Null text or token IDs are treated as empty. Text is never truncated.
``token_ids`` holds little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickerloom.llm import arrays
from tickerloom.llm.columns import sanitize_text, with_arrow_columns
from tickerloom.llm.tokenizer import TOKEN_ID_DTYPE, MAX_TEXT_BYTES_PER_BATCH, Tokenizer

_ENCODED_SCHEMA = "token_ids binary, n_tokens long"
_DECODED_SCHEMA = "decoded string"


def _map_in_slices(
    df: DataFrame,
    input_col: Column,
    transform: Callable[[pa.Array], dict],
    output_schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.iter_bounded_slices(
                batch, MAX_TEXT_BYTES_PER_BATCH
            ):
                yield pa.record_batch(transform(batch[row_slice])).to_struct_array()

    return with_arrow_columns(df, input_col, process_batches, output_schema)


def _encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> dict[str, pa.Array]:
    token_ids = tokenizer.encode(texts)
    n_tokens = pc.divide(pc.binary_length(token_ids), TOKEN_ID_DTYPE.itemsize)
    return {"token_ids": token_ids.cast(pa.binary()), "n_tokens": n_tokens}


def encode(df: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Tokenize ``text_col`` and add the ``token_ids`` and ``n_tokens`` columns."""
    return _map_in_slices(
        df,
        sanitize_text(text_col),
        lambda texts: _encode_batch(tokenizer, texts),
        _ENCODED_SCHEMA,
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a ``decoded`` text column, skipping out-of-vocabulary IDs."""
    input_col = coalesce(col(token_ids_col), lit(b""))
    return _map_in_slices(
        df, input_col, lambda ids: {"decoded": tokenizer.decode(ids)}, _DECODED_SCHEMA
    )


def round_trip(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` then ``decode`` in one Python worker to inspect the text a model receives."""

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        encoded = _encode_batch(tokenizer, texts)
        return encoded | {"decoded": tokenizer.decode(encoded["token_ids"])}

    return _map_in_slices(
        df,
        sanitize_text(text_col),
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
    )
