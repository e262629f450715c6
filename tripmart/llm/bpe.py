"""Byte-pair encoding and decoding with a pretrained vocabulary that uses an end-of-word suffix.

Merges are applied lowest rank first, using a priority queue over a doubly linked list of symbols.
Only the normaliser and pre-tokeniser from the tokenizer file are delegated to the ``tokenizers``
library, so both implementations agree on every code point. No shuffle is required.

Token ids are packed into one binary value per text as little-endian uint32, which a data loader
can read with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from tripmart.llm.batches import list_array, map_batches, struct_array
from tripmart.llm.columns import text_or_empty
from tripmart.llm.words import TokenizedTexts

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 200_000  # per task

# Fast path: most words are Latin-1 letters, optionally followed by ASCII. No combining characters
# can affect these letters, so each only needs to be normalised and pre-tokenised once.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_LEADING_LETTERS = re.compile(rf"[{_LETTERS}]++(?![^\x00-\x7f])")

_MAX_BATCH_BYTES = 1024 * 1024
_TOMBSTONE = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(text: Column | str, tokenizer_json: str) -> Column:
    """Encode text as packed token ids, without truncating or adding special tokens.

    Null, empty or blank text yields no ids. Special tokens in the text are encoded as their own ids.
    """
    return map_batches(
        text_or_empty(text), _Encoder(tokenizer_json).encode, "binary", _MAX_BATCH_BYTES
    )


def decode(ids: Column | str, tokenizer_json: str, separator: str = " ") -> Column:
    """Decode packed ids to their tokens, including special tokens, joined by ``separator``.

    With a space separator this matches ``tokenizers`` when no decoder is configured.
    Out-of-vocabulary ids are skipped, and null or empty input yields an empty string.
    """
    return map_batches(
        coalesce(ids, lit(b"")),
        _decoder(tokenizer_json, separator),
        "string",
        _MAX_BATCH_BYTES,
    )


def round_trip(text: Column | str, tokenizer_json: str, separator: str = " ") -> Column:
    """Encode and decode text in one UDF, returning a struct of ``token_ids`` and ``decoded``.

    Chaining ``encode`` and ``decode`` gives the same values, but needs two Python workers per task.
    """
    encoder = _Encoder(tokenizer_json)
    decoder = _decoder(tokenizer_json, separator)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return struct_array(token_ids=ids, decoded=decoder(ids))

    return map_batches(
        text_or_empty(text),
        encode_and_decode,
        "struct<token_ids: binary, decoded: string>",
        _MAX_BATCH_BYTES,
    )


def token_count(ids: Column | str) -> Column:
    """Return the number of packed token ids."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


class Merges:
    """BPE merge rules, built from (left, right, merged) token id triples in rank order."""

    def __init__(
        self, ranked_merges: Sequence[tuple[int, int, int]], id_count: int
    ) -> None:
        self._merged = [merged for _, _, merged in ranked_merges]
        # Ranks indexed by left id, then right id. The extra empty entry is for _TOMBSTONE.
        self._ranks: list[dict[int, int]] = [{} for _ in range(id_count + 1)]
        for rank, (left, right, _) in enumerate(ranked_merges):
            self._ranks[left][right] = rank

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """Merge adjacent symbols until no rule applies, lowest rank first and leftmost on ties."""
        ranks, size = self._ranks, len(symbols)
        # A sentinel node, which never merges, follows the last symbol and precedes the first.
        nodes = [*symbols, _TOMBSTONE]
        next_index = [*range(1, size + 1), 0]
        prev_index = [*range(-1, size)]
        # Each heap entry packs the rank and the left symbol's position into one integer.
        heap = [
            rank * size + i
            for i in range(size)
            if (rank := ranks[nodes[i]].get(nodes[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), size)
            right = next_index[left]
            if ranks[nodes[left]].get(nodes[right]) != rank:
                continue  # Stale entry: one of the symbols was merged after it was queued
            nodes[left] = merged = self._merged[rank]
            nodes[right] = _TOMBSTONE
            predecessor = prev_index[left]
            successor = next_index[right]
            next_index[left], prev_index[successor] = successor, left
            if (rank := ranks[nodes[predecessor]].get(merged)) is not None:
                heappush(heap, rank * size + predecessor)
            if (rank := ranks[merged].get(nodes[successor])) is not None:
                heappush(heap, rank * size + left)
        return [node for node in nodes if node != _TOMBSTONE]


def _added_ids(config: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in config["added_tokens"]}


def _decoder(tokenizer_json: str, separator: str) -> Callable[[pa.Array], pa.Array]:
    config = json.loads(tokenizer_json)
    id_to_token = {
        token_id: token
        for token, token_id in (config["model"]["vocab"] | _added_ids(config)).items()
    }
    vocab = pa.array([id_to_token[token_id] for token_id in range(len(id_to_token))])

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        rows = [np.frombuffer(row, ID_TYPE) for row in packed_ids.to_pylist()]
        rows = [row[row < len(vocab)] for row in rows]
        tokens = list_array(
            vocab.take(np.concatenate(rows)), np.array([len(row) for row in rows])
        )
        return pc.binary_join(tokens, separator)

    return decode_batch


class _Encoder:
    """BPE encoder with a per-word cache. Supported vocabularies drop whitespace, so words are independent."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        if not model.get("end_of_word_suffix") or any(
            map(model.get, _UNSUPPORTED_OPTIONS)
        ):
            raise ValueError(
                "only plain BPE vocabularies with an end-of-word suffix are supported"
            )
        self._ids = vocab = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
            max(vocab.values()) + 1,
        )
        self._added = _added_ids(config)
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._rules_json = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text."""
        for cache in (self._words, self._pieces):
            while len(cache) > WORD_CACHE_SIZE:
                cache.popitem()  # Evict the newest entries, since frequent words are cached early
        words = TokenizedTexts.of(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(
            [
                self._words.get(word) or self._encode_word(word)
                for word in distinct_words
            ],
            pa.binary(),
        )
        return pc.binary_join(
            list_array(packed_ids.take(words.codes), words.lengths), b""
        )

    def _encode_word(self, word: str) -> bytes:
        if (prefix_match := _LEADING_LETTERS.match(word)) and self._letter_pieces:
            piece = prefix_match[0].translate(self._letter_pieces)
            suffix = word[prefix_match.end() :]
            ids = self._pieces.get(piece) or self._encode_piece(piece)
            if suffix:
                ids += self._words.get(suffix) or self._encode_word(suffix)
        else:
            ids = b"".join(map(self._encode_stretch, self._added_pattern.split(word)))
        self._words[word] = ids
        return ids

    def _encode_stretch(self, segment: str) -> bytes:
        if segment in self._added:
            return pack("<I", self._added[segment])
        return b"".join(
            self._pieces.get(piece) or self._encode_piece(piece)
            for piece in self._split(segment)
        )

    def _encode_piece(self, piece: str) -> bytes:
        symbols = [
            *map(self._ids.get, piece[:-1]),
            self._ids.get(piece[-1] + self._word_end),
        ]
        ids = self._merges.apply([symbol for symbol in symbols if symbol is not None])
        return self._pieces.setdefault(piece, pack(f"<{len(ids)}I", *ids))

    def _split(self, text: str) -> list[str]:
        normalized = (
            self._rules.normalizer.normalize_str(text)
            if self._rules.normalizer
            else text
        )
        return [
            piece for piece, _ in self._rules.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._rules_json)

    @cached_property
    def _letter_pieces(self) -> dict[int, str]:
        """Map each letter to its pre-tokenised form. Empty if a run of letters could be split."""
        translation_table = {
            ord(letter): "".join(self._split(letter)) for letter in _LETTERS
        }
        is_single_piece = self._split(_LETTERS) == [
            _LETTERS.translate(translation_table)
        ]
        return (
            translation_table
            if is_single_piece
            and not any(token[0] in _LETTERS for token in self._added)
            else {}
        )
