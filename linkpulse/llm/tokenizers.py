"""Tokenizers of public vocabulary files, made safe for texts of any length."""

from __future__ import annotations

import base64
import os

import numpy as np
import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern needs stack in proportion to a run of white space, so longer runs are encoded apart.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


class RankTokenizer:
    """Byte-level BPE from a base-64 rank file; text that looks like a special token is plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text.

        The pattern takes all but the last character of a run of white space
        as one unit, and all of it at the end of the text.  Long runs are cut
        out by that rule, so the ids are the same as without the cut.
        """
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() if run.end() == len(text) else run.end() - 1
            parts += [self._plain(text[at:run.start()]),
                      np.array(self.encoding._encode_single_piece(text[run.start():end]), np.uint32)]
            at = end
        return np.concatenate([*parts, self._plain(text[at:])]) if parts else self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())


class PieceTokenizer:
    """A sentencepiece model, which puts a space before the text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i)
                            else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        return np.array(self.model.encode(text, num_threads=1), np.uint32)
