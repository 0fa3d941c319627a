"""Independent plain-Python reference implementations of the library's text and page logic."""

import codecs
import re
import string
import unicodedata
from collections.abc import Container, Iterable
from html.parser import HTMLParser

import numpy as np

# Intentionally duplicated so that tests catch mistakes in the library's keyword lists.
BUILT_IN_LISTS = {
    "urgency": "deadline, ending, exclusive, expire, fast, final, flash, hurry, last, limited, "
    "now, now or never, quick, soon, today, urgent".split(", "),
    "scarcity": "almost gone, exclusive, few, last chance, left, limited, only, popular, rare, "
    "remaining, running out, sell out, shortage, stock".split(", "),
    "social_proof": "best seller, customers, everyone, favorite, join, others, people, popular, "
    "rating, recommended, reviews, trending, trending".split(", "),
}


def tokens(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def scalar_features(text: str) -> dict[str, float]:
    scores = {
        f"{name}_score": sum(keyword in text.lower() for keyword in keywords)
        for name, keywords in BUILT_IN_LISTS.items()
    }
    uppercase_count = len([character for character in text if character.isupper()])
    caps_ratio = float(np.float32(uppercase_count / len(text))) if text else 0.0
    return {**scores, "text_length": len(text.split()), "caps_ratio": caps_ratio}


def decode(body: bytes) -> tuple[str, str]:
    candidates = []
    for encoding in ("utf-8", "utf-16le", "utf-16be"):
        bom = "\ufeff".encode(encoding)
        if not candidates and body.startswith(bom):
            candidates = [encoding]
            body = body.removeprefix(bom)
    head = body[:2048].decode("latin-1").lower()
    candidates += re.findall(r"""<meta [^>]*charset=["']?([a-z0-9_-]+)""", head)[:1]
    for encoding in [*candidates, "utf-8"]:
        try:
            return encoding, codecs.decode(body, encoding)
        except (LookupError, UnicodeDecodeError):
            pass
    return "windows-1252", body.decode("cp1252", "replace")


class _PassageCollector(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.stretches = [""]
        self.hrefs = []
        self.hidden = 0

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.stretches[-1] += data

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.cut()
        if tag == "a" and not self.hidden:
            self.hrefs += [value or "" for name, value in attrs if name == "href"][:1]
        self.hidden += tag in ("script", "style", "template")

    def handle_endtag(self, tag: str) -> None:
        self.cut()
        self.hidden -= self.hidden > 0 and tag in ("script", "style", "template")

    def cut(self, *_) -> None:
        self.stretches.append("")

    handle_comment = handle_decl = handle_pi = cut


def passages(html: str) -> list[str]:
    collector = _PassageCollector()
    collector.feed(html)
    collector.close()
    return [segment.strip() for segment in collector.stretches if segment.strip()]


def hrefs(html: str) -> list[str]:
    collector = _PassageCollector()
    collector.feed(html)
    return collector.hrefs


def subword_pieces(text: str, vocabulary: Container[str]) -> list[str]:
    """Return all WordPiece tokens of a text, excluding the special start and end tokens."""
    cleaned_text = "".join(
        character
        for character in text.replace("\ufffd", "")
        if character in "\t\n\r" or unicodedata.category(character)[0] != "C"
    )
    spaced_text = ""
    for character in unicodedata.normalize("NFD", cleaned_text.lower()):
        category = unicodedata.category(character)
        is_ideograph = unicodedata.name(character, "").startswith(
            ("CJK UNIF", "CJK COMPAT")
        )
        if is_ideograph or category[0] == "P" or character in string.punctuation:
            spaced_text += f" {character} "
        elif category != "Mn":
            spaced_text += character
    return [
        piece
        for word in spaced_text.split()
        for piece in _split_into_subwords(word, vocabulary)
    ]


def _split_into_subwords(word: str, vocabulary: Container[str]) -> list[str]:
    if len(word) > 100:
        return ["[UNK]"]
    pieces = []
    while word:
        prefix = "##" if pieces else ""
        end = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocabulary),
            None,
        )
        if end is None:
            return ["[UNK]"]
        pieces.append(prefix + word[:end])
        word = word[end:]
    return pieces


def auroc(labels_and_scores: Iterable[tuple[int, float]]) -> float | None:
    """Compute AUROC by pairwise comparison of positive and negative scores."""
    rows = list(labels_and_scores)
    positives = np.array([score for label, score in rows if label > 0])
    negatives = np.array([score for label, score in rows if label <= 0])
    if not len(positives) or not len(negatives):
        return None
    return float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2))
