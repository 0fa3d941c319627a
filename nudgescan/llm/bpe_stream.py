"""Streaming BPE encoder and decoder whose state does not grow with the input.

Supports ``tokenizer.json`` files for lowercasing, byte-level BPE with an end-of-word suffix. Text
is NFC-normalized, lowercased and pre-tokenized into words: English contractions, runs of letters,
single digits and runs of other symbols. Whitespace is dropped.
"""

import codecs
import json
import re
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from nudgescan.llm.arrays import (
    to_arrow_strings,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from nudgescan.llm.bpe_merges import NO_TOKEN, MergeList, bytes_to_unicode

_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_SPLIT = pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True)
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_UNSEEN, _SPACE, _SINGLE, _LETTER, _SIGN = range(5)
# Lone surrogates serve as placeholders for special tokens because valid text never contains them.
_FIRST_SURROGATE = 0xD800


@dataclass(frozen=True)
class BpeModel:
    """The parts of a tokenizer file needed for encoding and decoding."""

    merges: MergeList
    names: list[str]
    special_ids: dict[str, int]
    suffix: str

    @classmethod
    def load(cls, path: str | Path) -> "BpeModel":
        """Load a tokenizer file, raising ``ValueError`` if the tokenizer type is unsupported."""
        spec = json.loads(Path(path).read_bytes())
        model = spec["model"]
        suffix = spec["model"].get("end_of_word_suffix")
        steps = [
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        ]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if (
            not suffix
            or steps != _NORMALIZERS
            or split.get("pattern") != {"Regex": _WORD_PATTERN}
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"] | special_ids
        merges = MergeList(model["vocab"], model["merges"], suffix)
        return cls(merges, sorted(ids, key=ids.get), special_ids, suffix)

    def text_spelling(self) -> pa.Array:
        """Return each token's decoded bytes, with the end-of-word suffix replaced by a space."""
        char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())} | {
            " ": ord(" ")
        }
        return pa.array(
            (
                f"{name} ".encode()
                if name in self.special_ids
                else bytes(map(char_to_byte.get, name.replace(self.suffix, " ")))
            )
            for name in self.names
        )

    def name_spelling(self) -> pa.Array:
        """Return each token's name as bytes, followed by a space."""
        return pa.array(f"{name} ".encode() for name in self.names)


class Encoder:
    """Incrementally encode arbitrarily chunked texts, emitting each token id once it is stable.

    A token is stable once its word has ended or it is followed by the merge list's full lookahead.
    Only a few characters and at most one window of an incomplete word are buffered between calls.
    """

    def __init__(self, merges: MergeList, special_ids: dict[str, int]) -> None:
        self._merges = merges
        self._window = 4 * (merges.lookahead + int(merges.token_bytes.max()))
        self._splitter = _WordSplitter(list(special_ids))
        self._special_ids = np.array(list(special_ids.values()), np.int32)
        self.held = np.zeros(0, np.uint8)

    def feed(self, fragments: Sequence[str]) -> list[np.ndarray]:
        """Return the newly stable ids per fragment. Every fragment but the last ends a text."""
        data, starts, fragment_offsets = self._splitter.feed(fragments)
        fragment_offsets[1:] += len(self.held)
        if len(self.held):
            data = np.append(self.held, data)
            starts = np.append(0, starts + len(self.held))
        first_words = np.searchsorted(starts, fragment_offsets[:-1])
        num_complete = len(starts) - (first_words[-1] < len(starts))
        offsets = np.append(starts, len(data))[: num_complete + 1]

        ids, counts = self._encode_words(to_arrow_strings(data, offsets))
        ids_by_fragment = np.split(ids, lengths_to_offsets(counts)[first_words[1:]])
        tail = data[offsets[-1] :]
        tokens, (consumed,) = self._slide(tail, np.array([0, len(tail)]), ended=False)
        self.held = tail[consumed:].copy()
        ids_by_fragment[-1] = np.append(ids_by_fragment[-1], tokens[tokens != NO_TOKEN])
        return ids_by_fragment

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word counts for complete words, encoding duplicates once."""
        encoded = words.dictionary_encode()
        data, offsets = flatten_strings(encoded.dictionary)
        tokens, _ = self._slide(data, offsets, ended=True)
        special_indices = pc.index_in(
            self._splitter.stand_ins, encoded.dictionary
        ).to_pylist()
        for word_idx, special_id in zip(
            special_indices, self._special_ids, strict=True
        ):
            if word_idx is not None:
                tokens[offsets[word_idx] : offsets[word_idx + 1]] = NO_TOKEN
                tokens[offsets[word_idx]] = special_id
        indices = encoded.indices.to_numpy()
        token_offsets = lengths_to_offsets(tokens != NO_TOKEN)[offsets]
        counts = np.diff(token_offsets)[indices]
        return (
            tokens[tokens != NO_TOKEN][concat_ranges(token_offsets[indices], counts)],
            counts,
        )

    def _slide(
        self, data: np.ndarray, offsets: np.ndarray, *, ended: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize with a sliding window; return stable tokens and the offset reached per word."""
        tokens = np.full(len(data), NO_TOKEN, np.int32)
        cursors, ends = offsets[:-1].copy(), offsets[1:]
        while len(
            active := np.flatnonzero(ends - cursors > (0 if ended else self._window))
        ):
            sizes = np.minimum(ends[active] - cursors[active], self._window)
            idx = concat_ranges(cursors[active], sizes)
            ends_word = cursors[active] + sizes == ends[active]
            merged = self._merges.apply(data[idx], sizes, ends_word)
            stable_ends = (
                cursors[active] + sizes - np.where(ends_word, 0, self._merges.lookahead)
            )
            lengths = self._merges.token_bytes[merged]
            is_stable = idx + lengths <= np.repeat(stable_ends, sizes)
            tokens[idx] = np.where(is_stable, merged, NO_TOKEN)
            cursors[active] += segment_sums(
                lengths * is_stable, lengths_to_offsets(sizes)
            )
        return tokens, cursors


class Decoder:
    """Incrementally decode arbitrarily chunked token ids into text.

    A token can end in the middle of a UTF-8 character, so up to three bytes are buffered between
    calls. Invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, id_to_bytes: pa.Array) -> None:
        self._spelling = id_to_bytes.cast(pa.large_binary())
        self.held = b""

    def feed(self, ids: np.ndarray, *, last: bool = False) -> str:
        """Return the characters completed by ``ids``. Set ``last`` on a text's final chunk."""
        data = self.held + flatten_strings(self._spelling.take(ids))[0].tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", last)
        self.held = data[consumed:]
        return text


class _WordSplitter:
    """Streaming pre-tokenizer that normalizes texts and finds word boundaries."""

    def __init__(self, special_tokens: list[str]) -> None:
        self._stand_in = {
            name: chr(_FIRST_SURROGATE + i) for i, name in enumerate(special_tokens)
        }
        self.stand_ins = pa.array(
            map(_encode_utf8, self._stand_in.values()), pa.large_binary()
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._longest_special = max(map(len, special_tokens), default=1)
        self._lower = np.zeros(sys.maxunicode + 1, "<u4")
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        for codepoint in map(ord, self._stand_in.values()):
            self._lower[codepoint], self._kinds[codepoint] = codepoint, _SINGLE
        self._held, self._last_kind = "", _SPACE

    def feed(
        self, fragments: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated word bytes, word start offsets and fragment offsets."""
        *texts, last = self._held + fragments[0], *fragments[1:]
        split_pos = self._safe_cut(last)
        self._held = last[split_pos:]
        texts = [self._composed(text) + " " for text in texts] + [
            self._composed(last[:split_pos])
        ]
        codepoints = np.frombuffer(
            "".join(texts).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        codepoints, kinds = self._classify(codepoints)

        kinds = np.append(np.uint8(self._last_kind), kinds)
        self._last_kind = kinds[-1]
        word_starts = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _SINGLE)
        non_space = np.flatnonzero(kinds[1:] != _SPACE)
        word_starts = np.flatnonzero(
            _split_contractions(codepoints, word_starts)[non_space]
        )

        text = codepoints[non_space].tobytes().decode("utf-32-le", "surrogatepass")
        data = np.frombuffer(_encode_utf8(text), np.uint8)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        fragment_offsets = np.searchsorted(
            non_space, lengths_to_offsets([len(text) for text in texts])
        )
        return data, byte_offsets[word_starts], byte_offsets[fragment_offsets]

    def _safe_cut(self, text: str) -> int:
        """Find the last split point outside special tokens, contractions or composed characters."""
        for pos in range(len(text) - self._longest_special, 0, -1):
            char = text[pos]
            # Combining marks and Hangul vowel and final jamo compose with the preceding character.
            is_combining = (
                unicodedata.category(char)[0] == "M" or 0x1160 <= ord(char) < 0x1200
            )
            in_contraction = char != "'" and "'" in text[max(pos - 3, 0) : pos]
            matches = self._special.finditer(
                text, max(pos - self._longest_special, 0), pos + self._longest_special
            )
            if not (
                is_combining
                or in_contraction
                or any(x.start() < pos < x.end() for x in matches)
            ):
                return pos
        return 0

    def _composed(self, text: str) -> str:
        """Normalize text to NFC and replace special tokens with placeholders."""
        placeholders = [self._stand_in[name] for name in self._special.findall(text)]
        parts = []
        for part, placeholder in zip(
            self._special.split(text), [*placeholders, ""], strict=True
        ):
            if not unicodedata.is_normalized("NFC", part):
                part = normalizers.NFC().normalize_str(part)
            # U+0130 is the only uppercase letter that lowercases to two characters.
            parts += [part.replace("İ", "İ".lower()), placeholder]
        return "".join(parts)

    def _classify(self, codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercase form and character class of each code point.

        Both vary by Unicode version, so they are looked up in the tokenizers library and cached.
        """
        for codepoint in np.unique(codepoints[self._kinds.take(codepoints) == _UNSEEN]):
            lower = normalizers.Lowercase().normalize_str(chr(codepoint))
            words_doubled, words_prefixed = (
                len(_SPLIT.pre_tokenize_str(x + lower)) for x in (lower, "a")
            )
            kind = {0: _SPACE, 2: _SINGLE}.get(
                words_doubled, _LETTER if words_prefixed == 1 else _SIGN
            )
            self._lower[codepoint], self._kinds[codepoint] = ord(lower), kind
        return self._lower.take(codepoints), self._kinds.take(codepoints)


def _split_contractions(codepoints: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return a word-start mask in which each contraction at a word start is a separate word."""
    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_start)
    is_start = np.append(is_start, True)
    for contraction in _CONTRACTIONS:
        idx = apostrophes[apostrophes + len(contraction) <= len(codepoints)]
        for offset, char in enumerate(contraction):
            idx = idx[codepoints[idx + offset] == ord(char)]
        is_start[idx + 1], is_start[idx + len(contraction)] = False, True
    return is_start[:-1]


def _encode_utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")
