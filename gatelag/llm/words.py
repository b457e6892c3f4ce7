"""Normalise texts to lowercase letters and digits, and tokenize them into words."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatelag.llm.arrays import RaggedArray, lengths_to_offsets
from gatelag.llm.workers import slice_by_bytes

SPACE = ord(" ")
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Unicode has no letters or digits beyond its first four planes.
_NUM_CODE_POINTS = 0x40000
_SURROGATES = slice(0xD800, 0xE000)
_BYTES_PER_BATCH = 2**20


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


@cache
def _case_fold_table() -> np.ndarray:
    code_points = np.arange(_NUM_CODE_POINTS, dtype="<u4")
    code_points[_SURROGATES] = SPACE
    folded = pc.replace_substring_regex(
        pc.utf8_lower(_from_code_points(code_points)), f"[^{WORD_CHARACTERS}]", " "
    )
    return _to_code_points(folded.as_py())


def fold_case(texts: pa.Array, padding: int = 1) -> RaggedArray:
    """Return each text's lowercased code points, with non-word characters replaced by spaces.

    Character positions are preserved, and ``padding`` spaces are appended to each text.
    """
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [
        raw_text.decode(errors="replace") + " " * padding for raw_text in raw_texts
    ]
    lengths = np.array([len(text) for text in padded], dtype=np.int64)
    return RaggedArray(
        _case_fold_table().take(_to_code_points("".join(padded)), mode="clip"),
        lengths_to_offsets(lengths),
    )


def _to_utf8(texts: RaggedArray) -> RaggedArray:
    byte_widths = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], texts.values, side="right"
    )
    return RaggedArray(
        np.frombuffer(_from_code_points(texts.values).encode(), np.uint8),
        lengths_to_offsets(byte_widths)[texts.offsets],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts.

    Most words repeat, so ``spellings`` stores each distinct word once to avoid redundant work. ``by_text``
    has one row per text, holding its words as indices into ``spellings``. ``starts`` and ``ends`` are
    aligned with those indices and give each word's character offsets within its text.
    """

    spellings: RaggedArray
    by_text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts in small batches, since code point arrays use several times the memory of the input."""
        batches = [
            cls._split(texts[chunk])
            for chunk in slice_by_bytes(texts, _BYTES_PER_BATCH)
        ]
        spellings, word_ids = RaggedArray.joined(
            [batch.spellings for batch in batches]
        ).distinct()
        ids_by_batch = RaggedArray(
            word_ids,
            lengths_to_offsets(np.array([len(batch.spellings) for batch in batches])),
        )
        by_text = [
            RaggedArray(ids_by_batch[i][batch.by_text.values], batch.by_text.offsets)
            for i, batch in enumerate(batches)
        ]
        starts, ends = np.concatenate(
            [(batch.starts, batch.ends) for batch in batches], axis=1
        )
        return cls(spellings, RaggedArray.joined(by_text), starts, ends)

    @classmethod
    def _split(cls, texts: pa.Array) -> Self:
        folded = fold_case(texts)
        is_word_char = folded.values != SPACE
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        spellings, word_ids = RaggedArray(
            folded.values[is_word_char], lengths_to_offsets(ends - starts)
        ).distinct()
        by_text = RaggedArray(word_ids, np.searchsorted(starts, folded.offsets))
        text_starts = np.repeat(folded.offsets[:-1], by_text.lengths)
        return cls(
            _to_utf8(spellings),
            by_text,
            *(
                (positions - text_starts).astype(np.int32)
                for positions in (starts, ends)
            ),
        )
