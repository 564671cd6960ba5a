"""Tokenizers from vocabulary files, and the places where a text can safely be cut for them.

A safe boundary is one at which both sides, encoded apart, give the tokens of the whole. The
boundaries used here lie before a space that follows a visible character. They are used only for
tokenizers whose configuration shows that no token can span one.
"""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers

_SPACE = 0x20
_CONTINUATION_BYTES = range(0x80, 0xC0)
# Two-byte characters from U+00C0 on, among which there is no white space.
_TWO_BYTE_LETTER_LEADS = range(0xC3, 0xE0)
# The mark that stands for a space in sentencepiece vocabularies.
_SPACE_MARK = "▁"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default TOKENIZER_DIR. Executors need the same path."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class JsonTokenizer:
    """A ``.json`` tokenizer of the tokenizers library, without truncation or padding."""

    def __init__(self, path: str):
        # A task owns one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        splitter = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        self.can_cut = (
            config["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not any(" " in token["content"] or token["rstrip"] for token in added)
        )

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece, without added special tokens."""
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def after_cut(self, piece: str) -> str:
        """What to encode for a piece that starts at a safe boundary."""
        return piece


class SentencePieceTokenizer:
    """A ``.model`` tokenizer of the sentencepiece library."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        joins_words = re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}| ").search
        adds_space = self._model.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
        self.can_cut = adds_space and not any(map(joins_words, pieces))

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece, without begin and end tokens."""
        return self._model.encode(pieces, num_threads=1) if pieces else []

    def after_cut(self, piece: str) -> str:
        """What to encode for a piece that starts at a safe boundary: the model adds the space."""
        return piece[1:]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> JsonTokenizer | SentencePieceTokenizer:
    """The tokenizer of a ``.json`` or ``.model`` file, loaded once per process."""
    kinds = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if Path(path).suffix not in kinds:
        raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
    return kinds[Path(path).suffix](path)


def find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The safe boundaries in consecutive UTF-8 texts. None is a text's first or last byte."""
    spaces = np.flatnonzero(data == _SPACE)
    previous, lead = (data.take(spaces - back, mode="clip") for back in (1, 2))
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[spaces] = _is_in_range(previous, range(_SPACE + 1, 0x7F)) | (
        _is_in_range(previous, _CONTINUATION_BYTES)
        & _is_in_range(lead, _TWO_BYTE_LETTER_LEADS)
    )
    is_safe[offsets] = is_safe[offsets - 1] = False
    return np.flatnonzero(is_safe)


def split_at_boundaries(
    offsets: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The byte offsets of the resulting pieces, and the offsets of each text among the pieces."""
    earlier_cuts = boundaries.searchsorted(offsets)
    return np.insert(boundaries, earlier_cuts, offsets), earlier_cuts + np.arange(
        len(offsets)
    )


def _is_in_range(values: np.ndarray, allowed: range) -> np.ndarray:
    return (values >= allowed.start) & (values < allowed.stop)
