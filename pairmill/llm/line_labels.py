"""Quality of texts from labelled lines: a linear-chain conditional random field.

Every line of a text is either content or boilerplate. A line's own features speak for one
of the two, and neighbouring lines tend to agree; Viterbi decoding finds the best labels
of all lines together. A text is kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import distinct
from .tables import labelled_sample

#: Labelled documents that the field is fitted on at most, chosen by a hash of ``doc_id``.
MAX_TRAINING_ROWS = 2_000
#: Least share of a text's words that must stand in content lines.
CONTENT_SHARE = 0.5
#: Words in a window, and the percentage of words in repeated windows above which a text fails.
WINDOW, REPEATED_PERCENT = 5, 20
#: Fewer words than this fail a text.
LEAST_WORDS = 10

BLANKS, SYMBOLS, SENTENCE_MARKS = " \t\n\v\f\r", "#*$%&|<>", (".", "!", "?", ":", '"', "”")
FEATURES = 9


def line_features(lines: list[str]) -> np.ndarray:
    """One row of features for every line; each lies between 0 and 1."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        words = line.split()
        n = len(words)
        if n:
            symbols = min(1.0, sum(map(line.count, SYMBOLS)) / n)
            rows.append((1.0, symbols, 1.0 - len(set(words)) / n, sum(map(str.isupper, words)) / n,
                         min(1.0, line.count("!") / n), float(line in seen), float(line.endswith(SENTENCE_MARKS)),
                         float(n < 5), min(1.0, n / 100)))
            seen.add(line)
        else:
            rows.append((1.0, *[0.0] * (FEATURES - 1)))
    return np.array(rows)


class Field:
    """A linear-chain field with two labels, 0 for boilerplate and 1 for content.

    ``emission`` weighs a line's features in favour of content; ``moves[a, b]`` is the score
    of label ``b`` after label ``a``.
    """

    def __init__(self, emission: np.ndarray, moves: np.ndarray) -> None:
        self.emission, self.moves = emission, moves

    def decode(self, features: np.ndarray) -> list[int]:
        """Viterbi: the labels of greatest total score; content wins a tie."""
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        scores = (features @ self.emission).tolist()
        best0, best1, back = 0.0, scores[0], []
        for score in scores[1:]:
            from0, from1 = best0 + stay0, best1 + to0
            other0, other1 = best0 + to1, best1 + stay1
            back.append((int(from1 >= from0), int(other1 >= other0)))
            best0, best1 = max(from0, from1), max(other0, other1) + score
        labels = [int(best1 >= best0)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def _expected(field: Field, features: np.ndarray, active: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Chance of content for every line, and expected moves.

    Lines are packed by their place in the text: first the first lines of all texts, then
    the second lines of the ``active[1]`` texts that have one, and so on, the longest text first.
    """
    weights = np.exp(np.clip(features @ field.emission, -30, 30))
    weights, moves = np.stack([np.ones_like(weights), weights], axis=1), np.exp(field.moves)
    starts = np.cumsum([0, *active]).tolist()
    # Forward and backward chances, scaled to sum 1 at every line.
    forward, backward = np.empty_like(weights), np.ones_like(weights)
    forward[:active[0]] = weights[:active[0]] / weights[:active[0]].sum(axis=1, keepdims=True)
    for t in range(1, len(active)):
        here, before = slice(starts[t], starts[t + 1]), slice(starts[t - 1], starts[t - 1] + active[t])
        reached = (forward[before] @ moves) * weights[here]
        forward[here] = reached / reached.sum(axis=1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        here, before = slice(starts[t], starts[t + 1]), slice(starts[t - 1], starts[t - 1] + active[t])
        ahead = weights[here] * backward[here]
        reached = ahead @ moves.T
        backward[before] = reached / reached.sum(axis=1, keepdims=True)
        both = forward[before] / (forward[before] * reached).sum(axis=1, keepdims=True)
        expected += (both.T @ ahead) * moves
    joint = forward * backward
    return joint[:, 1] / np.maximum(joint.sum(axis=1), 1e-300), expected


def train(texts: list[str], good: np.ndarray, steps: int = 60, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """Fit a field by conditional likelihood, from texts that are labelled as a whole.

    First every line has its text's label and lines are judged alone. Then the lines of bad
    texts that look like content are relabelled, and the field is fitted to these labels,
    moves included. Memory follows the lines present, however unlike the texts' lengths are.
    """
    rows = sorted(((text.count("\n") + 1, text, label) for text, label in zip(texts, good, strict=True)),
                  key=lambda row: -row[0])
    lengths = np.array([row[0] for row in rows])
    # Texts that have a line at each place, and where the lines of each place start.
    active = len(rows) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), side="right")
    starts = np.cumsum(active) - active
    features, labels, share = np.empty((lengths.sum(), FEATURES)), np.empty(lengths.sum()), np.empty(lengths.sum())
    for at, (length, text, label) in enumerate(rows):
        lines = starts[:length] + at
        # Each text counts once for its lines, however many it has.
        features[lines], labels[lines], share[lines] = line_features(text.split("\n")), label, 1 / length
    field = Field(np.zeros(FEATURES), np.zeros((2, 2)))
    for chained in (False, True):
        moments = np.zeros((2, FEATURES + 4))
        if chained:
            alone = features @ field.emission > 0
            labels = np.where(labels > 0, 1.0, alone)
            before = np.arange(active[0], len(labels)) - np.repeat(active[:-1], active[1:])
            pairs = labels[before] + 2 * labels[active[0]:]
            seen = np.array([[(pairs == 0).sum(), (pairs == 2).sum()], [(pairs == 1).sum(), (pairs == 3).sum()]])
        for step in range(1, steps + 1):
            if chained:
                content, moves = _expected(field, features, active.tolist())
                change = (seen - moves) / max(1, seen.sum())
            else:
                content, change = 1 / (1 + np.exp(-(features @ field.emission))), np.zeros((2, 2))
            slope = ((labels - content) * share) @ features / len(rows)
            slope = np.concatenate([slope - decay * field.emission, change.ravel() - decay * field.moves.ravel()])
            moments = np.stack([0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2])
            move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            field = Field(field.emission + move[:FEATURES],
                          field.moves + (move[FEATURES:].reshape(2, 2) if chained else 0.0))
    return field


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Broadcast:
    """Fit a field on documents labelled by ``quality`` (1 good, 0 bad) and broadcast its 13 weights.

    At most ``max_rows`` labelled documents are used, whole, so the fit runs in one task whose
    memory follows their lines. Without labelled documents every line counts as content.
    """
    def weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches).sort_values(["order", "text"])
        field = train(rows["text"].tolist(), rows["label"].to_numpy(np.float64))
        yield pd.DataFrame({"weight": np.concatenate([field.emission, field.moves.ravel()])})

    sample = labelled_sample(docs, labels, "quality", max_rows)
    found = [row.weight for row in sample.repartition(1).mapInPandas(weights, "weight double").collect()]
    return docs.sparkSession.sparkContext.broadcast(np.array(found or [0.0] * (FEATURES + 4)))


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside ``width``-word windows that occur twice or more, the first occurrence included."""
    if len(words) <= width:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(windows) + i]
    ordered = np.sort(windows)
    twice = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measured(text: str, field: Field) -> tuple:
    """Figures of one text, in the order of ``quality``."""
    words = text.encode("utf-8").split()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(BLANKS)]
    n = len(words)
    repeated = repeated_words(words)
    failed = n < LEAST_WORDS or 100 * repeated > REPEATED_PERCENT * n
    sizes = [len(line.split()) for line in lines]
    content = sum(size for size, label in zip(sizes, field.decode(line_features(lines)), strict=True) if label)
    share = content / max(1, sum(sizes))
    return (n, len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(filled) - len(set(filled)), repeated, failed, not failed and share >= CONTENT_SHARE, share)


def quality(text: Column, model: Broadcast) -> Column:
    """Quality figures of a whole text as a struct; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words``, ``base_failed`` (too few words
    or too many repeated ones), ``kept`` and ``content_share`` (of the words).
    """
    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, kept boolean, content_share double")
    def figures(texts: pd.Series) -> pd.DataFrame:
        field = Field(model.value[:FEATURES], model.value[FEATURES:].reshape(2, 2))
        return pd.DataFrame([measured(x, field) for x in texts], columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            "content_share"])

    return figures(F.coalesce(text, F.lit("")))
