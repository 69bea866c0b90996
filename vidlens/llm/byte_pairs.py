"""Byte-level BPE token ids of whole texts, and back to bytes.

A long text is cut into overlapping chunks that are pre-tokenised on their own.
Within an overlap the two chunks' pre-token boundaries soon agree; from such a
place on both would continue alike, so the text is split there and the pieces are
encoded separately, with the same ids as the whole text at once.
"""

from __future__ import annotations

import base64
import functools
import os
from itertools import accumulate

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from vidlens.llm.text_batches import with_text_columns

# Split pattern of the rank files: every match is encoded on its own.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS, OVERLAP_CHARS = 16_384, 256


class BytePairs:
    """Encoder and decoder over one rank file's content."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
        cuts = [0, *resynchronised_cuts(text, chunk, overlap), len(text)]
        parts = [self.encoding.encode_to_numpy(text[a:b], disallowed_special=())
                 for a, b in zip(cuts, cuts[1:])]
        return (parts[0] if len(parts) == 1 else np.concatenate(parts)).astype("<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist()))


def boundaries(text: str, start: int, stop: int) -> set[int]:
    """Ends of the pre-tokens of ``text[start:stop]`` that lie before white space.

    A run of white space looks at what follows it, so only a place before such a
    run is the same with and without the text behind it.
    """
    ends = accumulate(map(len, regex.findall(PRE_TOKEN, text[start:stop])), initial=start)
    return {e for e in ends if start < e < stop and text[e] in " \t\n" and not text[e - 1].isspace()}


def resynchronised_cuts(text: str, chunk: int, overlap: int) -> list[int]:
    """Places, about every ``chunk`` characters, where neighbouring chunks' boundaries agree.

    An overlap without such a place (one endless word, say) leaves its chunks joined.
    """
    cuts = []
    for start in range(chunk, len(text), chunk):
        # The chunk before ends with the overlap, the chunk after begins with it.
        ahead = boundaries(text, start - overlap, min(start + overlap, len(text)))
        own = boundaries(text, start, min(start + overlap, len(text)))
        if agreed := ahead & own:
            cuts.append(min(agreed))
    return cuts


@functools.lru_cache(maxsize=2)
def byte_pairs(rank_lines: bytes) -> BytePairs:
    return BytePairs(rank_lines)


def encode_documents(docs: DataFrame, rank_folder: str | None = None, rank_file: str = RANK_FILE,
                     text: str = "text", keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit) to each document.

    With ``decoded`` also ``decoded``, the bytes that the ids stand for. Null and
    empty texts have no tokens. ``rank_folder`` defaults to the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(rank_folder or os.environ["TOKENIZER_DIR"], rank_file), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def setup():
        pairs = byte_pairs(ranks.value)

        def compute(texts: list) -> dict:
            ids = [pairs.encode(t or "") for t in texts]
            made = {"n_tokens": [len(x) for x in ids], "token_ids": [x.tobytes() for x in ids]}
            return made | ({"decoded": [pairs.decode(x) for x in ids]} if decoded else {})

        return compute

    return with_text_columns(docs, text, setup, "n_tokens long, token_ids binary" + ", decoded binary" * decoded, keep)
