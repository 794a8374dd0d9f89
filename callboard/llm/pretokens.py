"""Pre-tokenization for byte-level BPE, and lookup of vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from callboard.llm.batches import TokenizedTexts

# Pre-tokenization regex used by the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Segments known to be a single pre-token: Latin letters, ASCII digits, or ASCII punctuation except the apostrophe.
_SINGLE_PRETOKEN_PATTERN = r"^ ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)$"

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_MAY_START_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def split_pretokens(texts: pa.Array) -> TokenizedTexts:
    """Split each text into the matches of :data:`SPLIT_PATTERN`.

    Texts are first split at boundaries that no match can span, and the regex runs once per distinct
    segment. It runs in the tokenizers library because other regex engines use different Unicode versions.
    """
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    segments = _split_at_safe_boundaries(texts)
    needs_regex = pc.invert(
        pc.match_substring_regex(segments.values, _SINGLE_PRETOKEN_PATTERN)
    )
    return segments.subdivided(
        needs_regex,
        lambda text: [match for match, _ in splitter.pre_tokenize_str(text)],
    )


def _split_at_safe_boundaries(texts: pa.Array) -> TokenizedTexts:
    """Split before a word's leading space, and between an ASCII alphanumeric and a following ASCII non-alphanumeric."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data_buffer = (data_buffer or pa.py_buffer(b""))[text_offsets[0] : text_offsets[-1]]
    data = np.frombuffer(data_buffer, np.uint8)
    text_offsets = text_offsets - text_offsets[0]
    is_alphanumeric = _IS_ALPHANUMERIC.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    # Texts are contiguous in the buffer, but one text's trailing space is not a leading space for the next.
    is_boundary[
        space_positions[
            ~_MAY_START_WHITE_SPACE[data[space_positions + 1]]
            & ~is_boundary[space_positions + 1]
        ]
    ] = True
    is_boundary[1:-1] |= is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return TokenizedTexts.encode(segments, np.searchsorted(boundaries, text_offsets))
