"""Byte-level BPE using speculative encoding with verification.

Greedy longest match produces candidate tokens for each word. A token sequence is the BPE encoding of its
bytes if and only if every adjacent pair is the encoding of its own bytes, so all candidate pairs are
verified in one vectorized check. Only words with an invalid pair fall back to rule-by-rule merging.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from stationflow.llm.arrays import (
    find_equal_runs,
    expand_counts,
    mix64,
    counts_to_offsets,
)
from stationflow.llm.tables import text_of, with_struct_fields
from stationflow.llm.tasks import map_slices, struct_array, text_bytes

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NEVER, _NO_TOKEN = np.iinfo(np.int64).max, -1
_WORD_CACHE_SIZE = 300_000


def encode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column. Null or empty text produces no tokens.

    Text is never truncated, duplicate rows get the same ids, and empty input gives empty output. Other columns
    pass through regardless of their names or nulls, except that an existing ``token_ids`` is replaced.
    """
    return df.withColumn(
        "token_ids", map_slices(text_of(), tokenizer.encode, "array<int>")
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ids = coalesce(col("token_ids"), array().cast("array<int>"))
    return df.withColumn("text", map_slices(ids, tokenizer.decode, "string"))


def encode_verified(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` as in ``encode``, plus ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        round_trips = pc.equal(tokenizer.decode(ids), texts)
        return struct_array(
            token_ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            round_trips=round_trips,
        )

    schema = "token_ids array<int>, n_tokens long, round_trips boolean"
    return with_struct_fields(df, map_slices(text_of(), encode_and_verify, schema))


def audit_round_trip(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode each row's ``text`` within one task, adding only the token count and checksums.

    The new columns are ``n_tokens``, ``ids_sha256`` (of the ids as little-endian 32-bit integers) and ``decoded_sha256``.
    """

    def compute_checksums(texts: pa.Array) -> pa.Array:
        encoded = tokenizer.encode(texts)
        ids = np.split(
            encoded.values.to_numpy().astype("<u4"), encoded.offsets.to_numpy()[1:-1]
        )
        decoded = tokenizer.decode(encoded).cast(pa.binary()).to_pylist()
        return struct_array(
            n_tokens=pa.array(map(len, ids), pa.int64()),
            ids_sha256=pa.array(hashlib.sha256(row_ids).hexdigest() for row_ids in ids),
            decoded_sha256=pa.array(
                hashlib.sha256(row_bytes).hexdigest() for row_bytes in decoded
            ),
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return with_struct_fields(df, map_slices(text_of(), compute_checksums, schema))


class Tokenizer:
    """Byte-level BPE tokenizer that loads the ``tokenizers`` library's JSON format and matches its output.

    ``path`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. The file is read once, on the driver.
    If ``match_added`` is false, added-token strings are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None, match_added: bool = True):
        config_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        config = json.loads(config_path.read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        id_to_bytes = {
            token: name.translate(alphabet).encode("latin-1")
            for name, token in vocab.items()
        }
        self._merges = _MergeTable(
            id_to_bytes,
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in rules],
        )

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes |= {
            token: content.encode() for content, token in added_tokens.items()
        }
        # Append an empty entry that all unknown ids decode to.
        decode_table = [
            id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(decode_table, pa.large_binary())
        self._added = {
            content: np.int32(token).tobytes()
            for content, token in added_tokens.items()
            if match_added
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._known = dict(self._added)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, caching the encodings of recently seen words."""
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known = dict(self._added)
        words_per_text = [self._words(text) for text in texts.to_pylist()]
        uncached_words = list(
            set(chain.from_iterable(words_per_text)).difference(self._known)
        )
        self._known.update(zip(uncached_words, self._merges.encode(uncached_words)))
        packed = [
            b"".join(map(self._known.__getitem__, words)) for words in words_per_text
        ]
        offsets = counts_to_offsets([len(id_bytes) // 4 for id_bytes in packed])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        data, offsets = text_bytes(
            self._spellings.take(
                np.where((tokens < 0) | (tokens > unk_id), unk_id, tokens)
            )
        )
        texts = np.split(
            data, offsets[counts_to_offsets(ids.value_lengths().to_numpy())[1:-1]]
        )
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self._at_added.split(text):
            words += [part] if part in self._added else _WORDS.findall(part)
        return words


class _IntLookup:
    """Integer-to-integer map with vectorized lookups."""

    def __init__(self, entries: dict[int, int], default: int):
        self._keys = pd.Index(mix64(np.array(list(entries), np.int64)))
        self._values = np.array([*entries.values(), default])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(mix64(keys))]


class _MergeTable:
    """BPE merge rules ``(left, right, merged)`` in rank order, with a trie of the tokens they can produce."""

    def __init__(
        self, id_to_bytes: dict[int, bytes], rules: list[tuple[int, int, int]]
    ):
        byte_to_id = {
            token_bytes: token
            for token, token_bytes in id_to_bytes.items()
            if len(token_bytes) == 1
        }
        self._byte_tokens = np.array([byte_to_id[bytes([byte])] for byte in range(256)])
        self._lengths = np.array(
            [len(id_to_bytes.get(token, b"")) for token in range(max(id_to_bytes) + 1)]
        )
        self._reach = self._lengths.max()
        self._ranks = _IntLookup(
            {left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)},
            _NEVER,
        )
        self._left, self._right, self._merged = (
            np.array(rules, np.int64).reshape(-1, 3).T
        )
        ranks = np.arange(len(rules))
        self._made_at = np.full(len(self._lengths), -1)
        self._made_at[self._merged] = ranks
        in_dependency_order = (
            np.maximum(self._made_at[self._left], self._made_at[self._right]) < ranks
        )
        if not (in_dependency_order & (self._made_at[self._merged] == ranks)).all():
            raise ValueError(
                "Every token must be made by one merge, after the merges that make its parts."
            )

        reachable = set(self._byte_tokens)
        for (left, right, token), compatible in zip(
            rules, self._stay_apart(self._left, self._right, ranks)
        ):
            if compatible and left in reachable and right in reachable:
                reachable.add(token)
        edges, node_to_token = {}, {}
        for token in sorted(reachable):
            node = 0
            for byte in id_to_bytes[token]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            node_to_token[node] = token
        self._child = _IntLookup(edges, -1)
        self._token_at = np.array(
            [node_to_token.get(node, -1) for node in range(len(edges) + 1)], np.int32
        )

    def encode(self, words: list[str]) -> list[bytes]:
        """Encode each word as token ids, packed as 32-bit integers."""
        data, offsets = text_bytes(pa.array(words, pa.large_string()))
        lengths = np.diff(offsets)
        word_idx, _ = expand_counts(lengths)
        tokens, starts = self._propose(data, offsets)
        pairs = np.flatnonzero(np.diff(word_idx[starts]) == 0)
        compatible = self._stay_apart(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NEVER)
        )
        failed = (
            np.bincount(word_idx[starts[pairs[~compatible]]], minlength=len(words)) > 0
        )

        token_at = np.full(len(data), _NO_TOKEN, np.int32)
        token_at[starts] = tokens
        token_at[failed[word_idx]] = self._merge(
            data[failed[word_idx]], lengths[failed]
        )
        is_start = token_at != _NO_TOKEN
        packed = token_at[is_start].tobytes()
        bounds = (4 * counts_to_offsets(is_start)[offsets]).tolist()
        return [packed[start:end] for start, end in zip(bounds, bounds[1:])]

    def _propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return greedy longest-match tokens and their start offsets, traversing the trie from every byte at once."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest = np.empty(len(data), np.int64)
        longest_end = np.empty(len(data), np.int64)
        active = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        depth = 0
        while len(active):
            node = self._child[node << 8 | data[active + depth]]
            depth += 1
            active, node = active[node >= 0], node[node >= 0]
            is_token = self._token_at[node] >= 0
            longest[active[is_token]], longest_end[active[is_token]] = (
                self._token_at[node[is_token]],
                active[is_token] + depth,
            )
            has_next = active + depth < word_end[active]
            active, node = active[has_next], node[has_next]

        starts = []
        pos = 0
        next_pos = longest_end.tolist()
        while pos < len(next_pos):
            starts.append(pos)
            pos = next_pos[pos]
        return longest[starts], np.array(starts, np.int64)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair's bytes encode to both tokens, with no rule below ``rank_limit`` joining them.

        The pair's merges are undone in reverse rank order. At each step, the two tokens adjacent to the
        boundary must have no rule that would apply before either is merged into its parent.
        """
        compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._ranks[left << 32 | right] < rank_limit
            compatible[pairs[crosses_boundary]] = False
            last_rank = np.maximum(self._made_at[left], self._made_at[right])
            pending = ~crosses_boundary & (last_rank >= 0)
            pairs = pairs[pending]
            left = left[pending]
            right = right[pending]
            last_rank = last_rank[pending]
            # Rank ties resolve left to right, so a merge across the boundary precedes the right token's merge.
            on_right = self._made_at[right] == last_rank
            left = np.where(on_right, left, self._right[last_rank])
            right = np.where(on_right, self._left[last_rank], right)
            rank_limit = last_rank + on_right
        return compatible

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merge rules to all words at once, by rank and leftmost first. Return the token starting at each byte.

        ``_reach`` is the maximum token length, so only pairs within that distance can conflict with a merge.
        Words are split into chunks of that length, and a pair with the lowest rank in its own and the adjacent
        chunks is merged immediately. A very long word therefore needs no more passes than a few of its chunks.
        """
        word_idx, byte_idx = expand_counts(lengths)
        chunk_offsets = counts_to_offsets(lengths // self._reach + 2)
        chunk_idx = chunk_offsets[word_idx] + byte_idx // self._reach
        token_at = self._byte_tokens[data]

        def get_pair_ranks(starts: np.ndarray) -> np.ndarray:
            next_pos = (starts + self._lengths[token_at[starts]]) % max(len(data), 1)
            return np.where(
                byte_idx[next_pos] > 0,
                self._ranks[token_at[starts] << 32 | token_at[next_pos]],
                _NEVER,
            )

        starts = np.arange(len(data))
        ranks = get_pair_ranks(starts)
        while len(starts):
            chunk_min = np.full(chunk_offsets[-1], _NEVER)
            np.minimum.at(chunk_min, chunk_idx[starts], ranks)
            local_min = np.minimum.reduce(
                [chunk_min, np.roll(chunk_min, 1), np.roll(chunk_min, -1)]
            )[chunk_idx[starts]]
            pending = local_min < _NEVER
            to_merge = np.flatnonzero(pending & (ranks == local_min))
            # In a run of identical tokens, merge every other pair once the first pair is eligible.
            _, pos_in_run = expand_counts(
                find_equal_runs(to_merge - np.arange(len(to_merge)))[1]
            )
            to_merge = to_merge[
                (pos_in_run % 2 == 0)
                & (ranks[to_merge - pos_in_run - 1] != ranks[to_merge])
            ]

            token_at[starts[to_merge]], token_at[starts[to_merge + 1]] = (
                self._merged[ranks[to_merge]],
                _NO_TOKEN,
            )
            pending[to_merge + 1] = False
            changed = np.concatenate([to_merge, to_merge[pending[to_merge - 1]] - 1])
            ranks[changed] = get_pair_ranks(starts[changed])
            starts, ranks = starts[pending], ranks[pending]
        return token_at


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from U+0100 upward to the bytes they encode. Visible Latin-1 needs no mapping."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 0x100))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without a normaliser, affixes or other options is supported."
        )
