"""Sentiment model backed by a table of WordPiece tokens with negative and positive weights."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from nudgescan.sentiment.model import MAX_TOKENS, SentimentModel
from nudgescan.sources.tables import collect_bounded
from nudgescan.workers import register_module_by_value

register_module_by_value(__name__)

MAX_PIECES = 1_000_000
MAX_WORD_LENGTH = 100
UNKNOWN, START, END = "[UNK]", "[CLS]", "[SEP]"

_INVISIBLE = r"[\p{C}\x{FFFD}&&[^\t\n\r]]"
_NON_SPACING_MARK = r"\p{Mn}"
# Punctuation, ASCII symbols, and the Unicode blocks and planes for CJK ideographs.
_STANDALONE_CHARACTER = r"[\p{P}$+<=>^`|~\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]"


def build_wordpiece_model(
    pieces_df: DataFrame, max_pieces: int = MAX_PIECES
) -> SentimentModel:
    """Build a sentiment model from a ``subword_pieces`` table.

    Each task receives the full model, so the table must not exceed ``max_pieces`` rows.
    """
    rows = collect_bounded(pieces_df, max_pieces, "the table of subword pieces")
    rows.sort(key=lambda row: row.token_id)
    token_ids = np.array([row.token_id for row in rows], np.int64)
    weights = np.array(
        [(row.negative_weight, row.positive_weight) for row in rows], np.float64
    )
    return SentimentModel(
        WordPieceEncoder([row.piece for row in rows], token_ids),
        MeanWeightScorer(token_ids, weights),
    )


class WordPieceEncoder:
    """Uncased WordPiece encoder that strips accents, truncates, and adds ``[CLS]`` and ``[SEP]``.

    Tokens never span a space, so each batch is split on spaces and only its distinct words are
    tokenized. Each text's token sequence is then reassembled in Arrow.
    """

    def __init__(
        self, pieces: Sequence[str], token_ids: np.ndarray, max_tokens: int = MAX_TOKENS
    ) -> None:
        vocab = {piece: index for index, piece in enumerate(pieces)}
        if missing := [piece for piece in (UNKNOWN, START, END) if piece not in vocab]:
            raise ValueError(f"the subword vocabulary lacks {', '.join(missing)}")
        self._tokenizer = _tokenizer(vocab)
        self._token_ids = token_ids
        self._start, self._end = token_ids[[vocab[START], vocab[END]]]
        self._max_pieces = max_tokens - 2

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the token IDs and truncation flag for each text."""
        words = pc.split_pattern(texts, " ")
        dict_encoded = words.values.dictionary_encode()
        ids_by_word = self._encode_words(dict_encoded.dictionary.to_pylist()).take(
            dict_encoded.indices
        )
        ids_by_text = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )
        truncated = ids_by_text.value_lengths().to_numpy() > self._max_pieces
        return self._framed(pc.list_slice(ids_by_text, 0, self._max_pieces)), truncated

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        # The tokenizer lowercases per character, but sigma's form depends on its position in a word.
        strip_invisible = normalizers.Replace(Regex(_INVISIBLE), "").normalize_str
        words = [
            strip_invisible(word).lower() if "Σ" in word else word for word in words
        ]
        encoding = self._tokenizer.encode(words, is_pretokenized=True)
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, self._token_ids[encoding.ids])

    def _framed(self, sequences: pa.ListArray) -> pa.ListArray:
        offsets = sequences.offsets.to_numpy()
        insert_positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        special_token_ids = np.tile([self._start, self._end], len(sequences))
        ids = np.insert(
            sequences.values.to_numpy(), insert_positions, special_token_ids
        )
        return pa.ListArray.from_arrays(offsets + 2 * np.arange(len(offsets)), ids)


class MeanWeightScorer:
    """Averages a text's token weights into one logit per class. ``token_ids`` must be ascending."""

    def __init__(self, token_ids: np.ndarray, weights: np.ndarray) -> None:
        self._token_ids = token_ids
        self._weights = weights

    def open(self) -> Callable[[pa.ListArray], np.ndarray]:
        """Return the scoring function. No model loading is needed."""
        return self._logits

    def _logits(self, ids: pa.ListArray) -> np.ndarray:
        offsets = ids.offsets.to_numpy()
        weights = self._weights[np.searchsorted(self._token_ids, ids.values.to_numpy())]
        return np.add.reduceat(weights, offsets[:-1]) / np.diff(offsets)[:, None]


def _tokenizer(vocab: dict[str, int]) -> Tokenizer:
    tokenizer = Tokenizer(
        models.WordPiece(
            vocab, unk_token=UNKNOWN, max_input_chars_per_word=MAX_WORD_LENGTH
        )
    )
    # Use explicit character classes because the built-in ones predate recent Unicode versions.
    tokenizer.normalizer = normalizers.Sequence(
        [
            normalizers.Replace(Regex(_INVISIBLE), ""),
            normalizers.Lowercase(),
            normalizers.NFD(),
            normalizers.Replace(Regex(_NON_SPACING_MARK), ""),
        ]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.Split(Regex(_STANDALONE_CHARACTER), "isolated"),
        ]
    )
    return tokenizer
