"""Build the skip-chain CRF graph of candidate PII mentions in a text.

Nodes are candidate words: words containing a digit, words capitalized mid-sentence, values after
``:`` or ``=``, words inside pattern matches, and capitalized words that are adjacent to or repeat
one of these. Every repeat of a mention that follows a context cue or matches a pattern is also a
node, regardless of case or length. All other words are non-PII by definition. Chain edges connect
adjacent nodes. Skip edges connect each node to the previous and the first node with the same
`stem`, at any distance, so a word repeated n times has 2n edges rather than n squared.

A word that is common in the corpus, or is a role mailbox name such as ``support``, provides no
evidence about its other occurrences. Its repeats are not added to the graph, and it only gets skip
edges where it is capitalized mid-sentence.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Collection, Sequence

import numpy as np

from reeltrail.llm.crf import Graph
from reeltrail.llm.pii_patterns import BASE_PII_TYPES, Span
from reeltrail.llm.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

PII_TYPES = (*BASE_PII_TYPES, "name", "secret")
LABELS = (*PII_TYPES, "plain")
NON_PII_LABEL = LABELS.index("plain")
NUM_FEATURES = 2**13
SPACE_EDGE, JOINED_EDGE, SKIP_EDGE = EDGE_TYPES = range(3)

# Context words that typically precede each type of PII.
CONTEXT_CUES = {
    "title": "doctor dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra",
    "name": "contact dear estimado lieber name named nombre regards signed sincerely",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "secret": "api_key apikey contraseña key passcode password passwort pwd secret token",
}
# Mailbox names that identify a role rather than a person.
ROLE_MAILBOXES = frozenset(
    """abuse accounts admin billing careers contact feedback hello help hostmaster info jobs legal
    mail marketing media news newsletter noreply office orders postmaster press privacy reply sales
    security service shop support team webmaster""".split()
)
# Frequent given names that are not also ordinary words.
GIVEN_NAMES = frozenset(
    """ahmed alejandro alexander alice ana andrea andreas andrew anna anne anthony antonio barbara
    carlos carmen catherine charles christine christopher claudia daniel david edward elena
    elizabeth emily emma fatima francisco george hans helen isabel ivan jacques james jane javier
    jennifer jessica john jorge jose joseph juan julia karen klaus laura linda lisa luis manuel
    margaret maria marie mary matthew michael michel miguel mohammed monika nathalie nicolas olga
    pablo patricia paul pedro peter philippe pierre priya richard robert sabine sandra sarah sofia
    sophie stefan steven susan thomas ursula william wolfgang""".split()
)
_CUE_BY_WORD = {
    word: cue for cue, words in CONTEXT_CUES.items() for word in words.split()
}
_UNCONSTRAINED_LABEL_MASK = np.isin(LABELS, ("phone", "name", "secret", "plain"))

_LOWER, _UPPER, _DIGIT = 1, 2, 3
_SENTENCE_END, _ASSIGNMENT = 1, 2
_CONNECTOR_PATTERN = re.compile(r"[-.()'/ ]{1,2}|[@+%_]")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")
_NUMBER_PATTERN = re.compile(r"[0-9](?:[-. ()/]{0,2}[0-9])*+")
_ACCENT_PATTERN = re.compile(r"[\u0300-\u036f]")
_STEM_PATTERN = re.compile(r"([^\W\d_]{4,}?)s?[0-9]{0,4}")


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the character class and punctuation type lookup tables, indexed by BMP code point."""
    characters = list(map(chr, range(2**16)))
    classes = np.array(
        [_LOWER * char.isalpha() + char.isupper() for char in characters], np.uint8
    )
    classes[ord("_")], classes[ord("0") : ord("9") + 1] = _LOWER, _DIGIT
    marks = np.zeros(2**16, np.uint8)
    marks[list(b".!?\n")], marks[list(b":=")] = _SENTENCE_END, _ASSIGNMENT
    return classes, marks


_CLASSES, _MARKS = _build_character_tables()


def stem(word: str) -> str:
    """Stem a case-folded word so that variants such as ``muñoz`` and ``munoz84`` match."""
    word = _strip_accents(word)
    return match[1] if (match := _STEM_PATTERN.fullmatch(word)) else word


def _strip_accents(word: str) -> str:
    return (
        word
        if word.isascii()
        else _ACCENT_PATTERN.sub("", unicodedata.normalize("NFD", word))
    )


class MentionGraph:
    """A text's candidate mentions: ``starts`` and ``ends`` offsets, and ``graph`` (None if empty)."""

    def __init__(
        self,
        text: str,
        pattern_spans: Sequence[Span],
        common_words: Collection[str] = (),
    ):
        self.text = text
        self.graph = None
        self._common = common_words
        self.starts = self.ends = np.zeros(0, int)
        code_points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        self._classes = _CLASSES.take(code_points, mode="clip")
        boundaries = np.flatnonzero(
            np.diff(self._classes > 0, prepend=False, append=False)
        )
        self._word_starts = boundaries[::2]
        self._word_ends = boundaries[1::2]
        if len(boundaries):
            marks = np.maximum.reduceat(
                _MARKS.take(code_points, mode="clip"), self._word_starts
            )
            self._marks = np.append(_SENTENCE_END, marks[:-1])
            self._known = get_labels_at(self._word_starts, pattern_spans)
            is_candidate = self._possible_mentions()
            self._evident = self._evident_stems(np.flatnonzero(is_candidate))
            if len(word_indices := np.flatnonzero(is_candidate | self._repeats())):
                self.starts, self.ends = (
                    self._word_starts[word_indices],
                    self._word_ends[word_indices],
                )
                self.graph = self._build_graph(word_indices)

    def added_spans(self, labels: np.ndarray) -> list[Span]:
        """Merge adjacent nodes with the same PII label into spans, excluding pattern matches."""
        spans: list[Span] = []
        for node in np.flatnonzero(
            (labels != NON_PII_LABEL) & self.graph.allowed[:, NON_PII_LABEL]
        ):
            span = Span(
                LABELS[labels[node]], int(self.starts[node]), int(self.ends[node])
            )
            same_kind = spans and spans[-1].kind == span.kind
            if same_kind and _CONNECTOR_PATTERN.fullmatch(
                self.text, spans[-1].end, span.start
            ):
                span = span._replace(start=spans.pop().start)
            spans.append(span)
        return spans

    def _word(self, idx: int) -> str:
        if not 0 <= idx < len(self._word_starts):
            return ""
        return self.text[self._word_starts[idx] : self._word_ends[idx]].casefold()

    def _is_ordinary(self, word: str) -> bool:
        return (
            word in self._common or word in ROLE_MAILBOXES
        ) and word not in GIVEN_NAMES

    def _gap(self, idx: int) -> str:
        """Return the separator before the word at ``idx``, truncated to its last 4 characters."""
        end = self._word_starts[idx] if idx < len(self._word_starts) else len(self.text)
        return self.text[max(self._word_ends[idx - 1] if idx else 0, end - 4) : end]

    def _possible_mentions(self) -> np.ndarray:
        is_capitalized = self._classes[self._word_starts] == _UPPER
        is_candidate = (
            (np.maximum.reduceat(self._classes, self._word_starts) == _DIGIT)
            | (is_capitalized & (self._marks != _SENTENCE_END))
            | (self._marks == _ASSIGNMENT)
            | (self._known != NON_PII_LABEL)
        )
        # The period after a title such as "Dr." is not a sentence boundary.
        for idx in np.flatnonzero(
            is_capitalized[1:] & is_capitalized[:-1] & ~is_candidate[1:]
        ):
            is_candidate[idx + 1] = _CUE_BY_WORD.get(self._word(idx)) == "title"
        if is_candidate.any():
            is_candidate[:-1] |= (
                is_capitalized[:-1] & is_candidate[1:] & (self._marks[1:] == 0)
            )
            candidate_stems = {
                stem(self._word(idx)) for idx in np.flatnonzero(is_candidate)
            }
            for idx in np.flatnonzero(is_capitalized & ~is_candidate):
                is_candidate[idx] = stem(self._word(idx)) in candidate_stems
        return is_candidate

    def _evident_stems(self, word_indices: np.ndarray) -> set[str]:
        """Return stems of mentions that follow a cue or match a pattern, excluding email domains."""
        stems = set()
        prev_idx = -1
        has_cue = False
        in_domain = False
        for idx in word_indices.tolist():
            word, gap = self._word(idx), self._gap(idx)
            continues_mention = (
                has_cue
                and prev_idx == idx - 1
                and bool(_CONNECTOR_PATTERN.fullmatch(gap))
            )
            has_cue = continues_mention or self._word(idx - 1) in _CUE_BY_WORD
            prev_idx = idx
            in_domain = LABELS[self._known[idx]] == "email" and (
                in_domain or gap == "@"
            )
            if (has_cue or self._known[idx] != NON_PII_LABEL) and not (
                in_domain or self._is_ordinary(word)
            ):
                stems.add(stem(word))
        return stems

    def _repeats(self) -> np.ndarray:
        """Return a mask of the words that share a stem with a cued or pattern-matched mention."""
        if not self._evident:
            return np.zeros(len(self._word_starts), bool)
        word_slices = map(slice, self._word_starts.tolist(), self._word_ends.tolist())
        words = list(map(self.text.__getitem__, word_slices))
        stem_matches = (
            word for word in set(words) if stem(word.casefold()) in self._evident
        )
        repeated_words = {
            word for word in stem_matches if not self._is_ordinary(word.casefold())
        }
        return np.fromiter(map(repeated_words.__contains__, words), bool, len(words))

    def _build_graph(self, word_indices: np.ndarray) -> Graph:
        features = []
        edges = []
        first_by_stem = {}
        last_by_stem = {}
        number_end, number_shape, in_domain = 0, "", False
        for node, (idx, start) in enumerate(
            zip(word_indices.tolist(), self.starts.tolist())
        ):
            word, gap = self._word(idx), self._gap(idx)
            if start >= number_end:
                number_match = _NUMBER_PATTERN.match(self.text, start)
                number_end = number_match.end() if number_match else start
                number_shape = (
                    re.sub("[0-9]", "0", number_match[0][:24]) if number_match else ""
                )
            features.append(self._features(idx, word, gap, number_shape))
            if (
                node
                and word_indices[node - 1] == idx - 1
                and _CONNECTOR_PATTERN.fullmatch(gap)
            ):
                edges.append(
                    (node - 1, node, SPACE_EDGE if gap == " " else JOINED_EDGE)
                )
            # Email domains do not identify a person, and neither do short words on their own.
            in_domain = LABELS[self._known[idx]] == "email" and (
                in_domain or gap == "@"
            )
            word_stem = stem(word)
            is_informative = len(word) > 2 or word_stem in self._evident
            if self._is_ordinary(word):
                is_informative = (
                    is_informative
                    and self._classes[start] == _UPPER
                    and not self._marks[idx]
                )
            if is_informative and not in_domain:
                antecedents = {
                    first_by_stem.setdefault(word_stem, node),
                    last_by_stem.get(word_stem, node),
                } - {node}
                edges += [
                    (antecedent, node, SKIP_EDGE) for antecedent in sorted(antecedents)
                ]
                last_by_stem[word_stem] = node
        pattern_labels = self._known[word_indices, None]
        allowed = np.where(
            pattern_labels == NON_PII_LABEL,
            _UNCONSTRAINED_LABEL_MASK,
            pattern_labels == np.arange(len(LABELS)),
        )
        return Graph(np.array(features), allowed, np.array(edges, int).reshape(-1, 3))

    def _features(self, idx: int, word: str, gap: str, number_shape: str) -> list[int]:
        classes = self._classes[self._word_starts[idx] : self._word_ends[idx]]
        shape = _REPEATED_CHAR_PATTERN.sub(
            r"\1", (classes + ord("0")).tobytes().decode()
        )
        shape = shape if len(shape) < 4 else "".join(sorted(set(shape))) + "mixed"
        length_bucket = len(word).bit_length()
        cues = [_CUE_BY_WORD.get(self._word(idx - offset), "") for offset in range(4)]
        mark = self._marks[idx]
        is_mixed_alnum = classes.max() == _DIGIT and not word.isdigit()
        is_given_name = [
            _strip_accents(self._word(idx - offset)) in GIVEN_NAMES
            for offset in range(2)
        ]
        features = (
            f"shape {shape}",
            f"shape {shape} {length_bucket}",
            f"mark {mark} {shape}",
            f"gap {gap}",
            f"next gap {self._gap(idx + 1)}",
            f"is cue {cues[0]}",
            f"cue {cues[1]} {shape}",
            f"cue {cues[1]} {mark}",
            f"near cue {cues[1] or cues[2] or cues[3]} {shape}",
            f"coded {is_mixed_alnum} {cues[1]} {mark}",
            f"ordinary {self._is_ordinary(word)} {bool(cues[1])}",
            f"given {is_given_name[0]} {is_given_name[1] and gap == ' '} {shape}",
            f"number {number_shape}",
            f"stutter {word in (self._word(idx - 1), self._word(idx + 1))}",
            f"opening {word[:4] if length_bucket > 4 else ''}",
        )
        return [
            zlib.crc32(feature.encode(errors="replace")) % NUM_FEATURES
            for feature in features
        ]


def get_labels_at(starts: np.ndarray, spans: Sequence[Span]) -> np.ndarray:
    """Return the label of the span containing each sorted offset, or `NON_PII_LABEL` if none."""
    labels = np.full(len(starts), NON_PII_LABEL)
    for span in reversed(spans):
        start_idx, end_idx = np.searchsorted(starts, (span.start, span.end))
        labels[start_idx:end_idx] = LABELS.index(span.kind)
    return labels
