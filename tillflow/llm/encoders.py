"""One interface to the tokenizer libraries: ``tokenizers`` for .json, SentencePiece for .model.

No begin or end tokens are added, nothing is truncated or padded, and a special token's string in a
text is treated as the library does by default. Tokens must not reach across words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# The characters with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")
_WORD_CACHE_SIZE = 750_000
_WORD_BOUNDARY_MARKER = "▁"


class JsonEncoder:
    """A ``tokenizers`` file. ``reach`` is the length of its longest special string."""

    def __init__(self, definition: bytes) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        specials = self._tokenizer.get_added_tokens_decoder().values()
        self.reach = max((len(token.content) for token in specials), default=0)

        # The plain byte-level split always cuts where white space follows something else.
        split = self._tokenizer.pre_tokenizer
        self._adds_up_by_words = (
            self._tokenizer.normalizer is None
            and isinstance(split, ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or re.search(r"\s", t.content) for t in specials
            )
        )
        self._word_counts: dict[str, int] = {}

    def counts(self, texts: Sequence[str]) -> list[int]:
        """The number of tokens in each text. Where that is exact, a word is encoded only once."""
        if not self._adds_up_by_words:
            return self._encoded_lengths(texts)
        known = self._word_counts
        if len(known) > _WORD_CACHE_SIZE:
            known.clear()
        split_texts = [_SPACED_WORD.findall(text) for text in texts]
        new = list(set(chain.from_iterable(split_texts)).difference(known))
        known.update(zip(new, self._encoded_lengths(new)))
        return [sum(map(known.__getitem__, words)) for words in split_texts]

    def word_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """For each token: its offset in code points, and whether it begins a word."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array([start for start, _ in encoding.offsets], np.int64)
        return offsets, np.diff(encoding.word_ids, prepend=-1) != 0

    def _encoded_lengths(self, texts: Sequence[str]) -> list[int]:
        encode = self._tokenizer.encode_batch_fast
        return [len(encode([text], add_special_tokens=False)[0]) for text in texts]


class SentencePieceEncoder:
    """A SentencePiece model that splits at white space."""

    # The longest piece that SentencePiece makes by default.
    reach = 16

    def __init__(self, definition: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=definition)

    def counts(self, texts: Sequence[str]) -> list[int]:
        """The number of tokens in each text."""
        return [len(self._model.encode(text)) for text in texts]

    def word_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """For each token: its offset in code points, and whether it begins a word."""
        encoding = self._model.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        begins = [
            piece.startswith(_WORD_BOUNDARY_MARKER)
            and not before.endswith(_WORD_BOUNDARY_MARKER)
            for before, piece in zip(["", *pieces], pieces)
        ]
        offsets = np.array([start for start, _ in encoding["offsets"]], np.int64)
        return offsets, np.array(begins, bool)


Encoder = JsonEncoder | SentencePieceEncoder
ENCODERS = {".json": JsonEncoder, ".model": SentencePieceEncoder}
