"""Token ids and counts from public tokenizer files, encoding each distinct word once.

The pre-tokenizers of the supported ``.json`` files never join characters across
the place where white space begins. A text's tokens are therefore those of its
units in turn: a run of white space with the word that follows. A worker keeps
the ids of units it has met, found by a 64-bit hash. Texts with white space
outside ASCII, on which regex engines differ, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd

from twofold.llm.text import SPACE, gather, segment_hashes

UNCLEAR = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")
KEPT_UNITS = 1_500_000
BATCH = 20_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; ``folder`` defaults to the TOKENIZER_DIR setting."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class UnitEncoder:
    """Encodes texts unit by unit and remembers the ids of each unit it has met.

    A unit is a run of the bytes in ``space`` with the bytes up to the next run.
    Subclasses encode units that were not met before.
    """

    space = SPACE

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self._known = pd.Index(np.zeros(0, np.uint64))
        self._ids = np.zeros(0, np.uint32)
        self._sizes = np.zeros(0, np.int64)

    def _encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch's texts in turn, and how many each text has."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        space = self.space[data]
        begins = np.concatenate([[True], space[1:] & ~space[:-1]])
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        codes, distinct = pd.factorize(segment_hashes(data, starts, ends))
        if len(self._known) > KEPT_UNITS:
            self._forget()
        new = np.flatnonzero(self._known.get_indexer(distinct) < 0)
        if len(new):
            seen = np.zeros(len(distinct), np.int64)
            seen[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = data.tobytes()
            ids, sizes = self._encode_units([raw[a:b] for a, b in zip(starts[seen[new]], ends[seen[new]])])
            self._known = self._known.append(pd.Index(distinct[new]))
            self._ids, self._sizes = np.concatenate([self._ids, ids]), np.concatenate([self._sizes, sizes])
        units = self._known.get_indexer(distinct)[codes]
        used = self._sizes[units]
        total = np.concatenate([[0], np.cumsum(used)])[np.searchsorted(starts, offsets)]
        return self._ids[gather((np.cumsum(self._sizes) - self._sizes)[units], used)], np.diff(total)


class JsonEncoder(UnitEncoder):
    """Encodes texts with a ``.json`` tokenizer file."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(content.decode())
        self._model.no_truncation()
        self._model.no_padding()
        settings = json.loads(content)
        self._widths = None
        if settings["normalizer"] is None and (settings["decoder"] or {}).get("type") == "ByteLevel":
            # Every token stands for as many bytes as its name has characters.
            names = self._model.get_vocab(with_added_tokens=True)
            self._widths = np.zeros(max(names.values()) + 1, np.int64)
            self._widths[list(names.values())] = [len(x) for x in names]
        # A special token that text around it can't change; it stands for itself wherever it occurs.
        fixed = [x for x in settings["added_tokens"] if x["special"] and not (x["normalized"] or x["single_word"] or x["lstrip"] or x["rstrip"])]
        self._between = (fixed[0]["content"].encode(), fixed[0]["id"]) if fixed else None
        super().__init__()

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), BATCH):
            found = [x.ids for x in self._model.encode_batch_fast(texts[at : at + BATCH], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for x in found for i in x), np.uint32, sizes[-1].sum()))
        return np.concatenate(ids), np.concatenate(sizes)

    def _encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of single units; many share a call, which is much faster than one call each."""
        if self._widths is None:
            return self._separated(units)
        # A unit without leading white space, or after one of white space only, would join the one before it: it starts a call.
        cuts = [i for i, u in enumerate(units) if i % 200 == 0 or not SPACE[u[0]] or units[i - 1].isspace()] + [len(units)]
        ids, _ = self._plain([b"".join(units[a:b]).decode() for a, b in zip(cuts, cuts[1:])])
        ends = np.cumsum(np.fromiter(map(len, units), np.int64, len(units)))
        last = np.searchsorted(np.cumsum(self._widths[ids]), ends) + 1
        return ids, np.diff(np.concatenate([[0], last]))

    def _separated(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units that share calls with a special token after each of them."""
        mark, mark_id = self._between or (b"", 0)
        if not mark or any(mark in u for u in units):
            return self._plain([u.decode() for u in units])
        ids, _ = self._plain([mark.join([*units[at : at + 200], b""]).decode() for at in range(0, len(units), 200)])
        ends = np.flatnonzero(ids == mark_id)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        if UNCLEAR.search(raw):
            return self._plain([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
        return super().encode(data, offsets)


class PieceEncoder:
    """Encodes texts with a SentencePiece ``.model`` file."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=content)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch's texts in turn, and how many each text has."""
        raw = data.tobytes()
        found = self._model.encode([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])], num_threads=1)
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(x) for x in found], np.int64)


_encoders: dict[bytes, JsonEncoder | PieceEncoder] = {}


def encoder(content: bytes) -> JsonEncoder | PieceEncoder:
    """This worker's encoder for a tokenizer file, kept between tasks with the units it has met."""
    if content not in _encoders:
        _encoders.clear()
        _encoders[content] = JsonEncoder(content) if content[:1] == b"{" else PieceEncoder(content)
    return _encoders[content]
