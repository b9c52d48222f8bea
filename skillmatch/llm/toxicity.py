"""A toxicity score by a bidirectional gated recurrent network, trained and run in numpy.

Words are runs of letters and digits. Each enters the network as four numbers: the word's log
ratio between toxic and other labelled texts, the highest and the mean ratio of its character
strings (which also recognise inflected and unseen forms), and a constant. The network reads
overlapping windows of words in both directions, pools its states by attention, and a text
scores as its most toxic window does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .labelled import fit_logistic, labelled_sample, probability, score_column, scored
from .texts import FOLDED_CODES, Powers, mixed, prefix_hashes, span_hashes, text_chunks, word_spans

WINDOW, STRIDE = 16, 8
STATES, INPUTS = 8, 4
BUCKETS = 1 << 18
GRAMS = (4, 5, 6)
# Labelled texts used for fitting, at most.
TRAINING_ROWS = 5000
THRESHOLD = 0.5
# Slope and offset of a model that has nothing to learn from.
UNTRAINED = (0.0, -30.0)
SEPARATORS = np.ones(256, bool)
SEPARATORS[48:58] = SEPARATORS[65:91] = SEPARATORS[97:123] = SEPARATORS[128:] = False


def word_codes(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> tuple:
    """Per distinct word its bucket, and the buckets of its character strings with their starts;
    then each word's distinct number and the number of words before each row."""
    starts, ends, before = word_spans(data, offsets, SEPARATORS)
    sums = prefix_hashes(data, FOLDED_CODES, powers)
    hashes = mixed(span_hashes(sums, starts, ends, powers))
    distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    begins, lengths = starts[first], (ends - starts)[first]
    grams, owners = [], []
    for n in GRAMS:
        # Strings start at every byte of the word; those at its end are cut short.
        owner = np.repeat(np.arange(len(distinct)), np.maximum(lengths - n + 1, 1))
        inside = np.arange(len(owner)) - np.searchsorted(owner, owner)
        at = begins[owner] + inside
        to = np.minimum(at + n, (begins + lengths)[owner])
        grams.append(mixed(span_hashes(sums, at, to, powers) + np.uint64(n)) % np.uint64(BUCKETS))
        owners.append(owner)
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    grams = np.concatenate(grams)[order].astype(np.int64)
    return (distinct % np.uint64(BUCKETS)).astype(np.int64), grams, np.searchsorted(owners[order], np.arange(len(distinct))), number, before


def bucket_ratios(rows: list[np.ndarray], labels: np.ndarray) -> dict[int | None, np.ndarray]:
    """Log ratio of toxic texts with a bucket to the number expected by chance, drawn to zero.

    Under 0 and 1 are the ratios without one text of that label which has the bucket: what a
    training text would see had it not been counted.
    """
    toxic, every = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for row, label in zip(rows, labels):
        every[row] += 1
        toxic[row] += label
    share = max(labels.mean(), 1e-3) if len(labels) else 1.0
    ratio = lambda t, e: np.log((np.maximum(t, 0) + 2) / (np.maximum(e, 0) * share + 2)).astype(np.float32)
    return {None: ratio(toxic, every), 0: ratio(toxic, every - 1), 1: ratio(toxic - 1, every - 1)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"W": (2, INPUTS, 3 * STATES), "U": (2, STATES, 3 * STATES), "b": (2, 1, 3 * STATES),
              "a": (2 * STATES, 1), "o": (2 * STATES, 1), "c": (1,)}
    return {name: (rng.normal(0, 0.3, shape) * (name not in "bc")).astype(np.float32) for name, shape in shapes.items()}


def run_network(net: dict[str, np.ndarray], inputs: np.ndarray, keep: bool = False):
    """Logits of windows ``inputs`` (word, window, input); with ``keep`` also what learning needs."""
    size, n, _ = inputs.shape
    states = np.empty((size, n, 2 * STATES), np.float32)
    kept: list = [[None] * size, [None] * size]
    for d, steps in enumerate((range(size), range(size - 1, -1, -1))):
        h = np.zeros((n, STATES), np.float32)
        U, fixed = net["U"][d], inputs @ net["W"][d] + net["b"][d]
        for t in steps:
            gates = _sigmoid(fixed[t, :, :2 * STATES] + h @ U[:, :2 * STATES])
            z, r = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(fixed[t, :, 2 * STATES:] + (r * h) @ U[:, 2 * STATES:])
            if keep:
                kept[d][t] = (h, z, r, new)
            h = h + z * (new - h)
            states[t, :, d * STATES:(d + 1) * STATES] = h
    focus = np.tanh(states) @ net["a"]
    focus = np.exp(focus - focus.max(0))
    focus /= focus.sum(0)
    pooled = (focus * states).sum(0)
    logits = (pooled @ net["o"])[:, 0] + net["c"]
    return (logits, states, focus, pooled, kept) if keep else logits


def window_logits(net: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """Logits of any number of windows (window, word, input), a few thousand at a time."""
    parts = [run_network(net, windows[i:i + 4096].transpose(1, 0, 2)) for i in range(0, len(windows), 4096)]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def network_slopes(net: dict[str, np.ndarray], inputs: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss, by back-propagation through attention and time."""
    logits, states, focus, pooled, kept = run_network(net, inputs, keep=True)
    error = ((_sigmoid(logits) - labels) / len(labels))[:, None].astype(np.float32)
    slopes = {name: np.zeros_like(value) for name, value in net.items()}
    slopes["o"], slopes["c"] = pooled.T @ error, error.sum(0)
    to_pooled = error @ net["o"].T
    to_focus = (states * to_pooled).sum(2, keepdims=True)
    to_focus = focus * (to_focus - (focus * to_focus).sum(0))
    curved = np.tanh(states)
    slopes["a"] = np.einsum("tni,tnj->ij", curved, to_focus)
    to_states = focus * to_pooled + to_focus * net["a"].T * (1 - curved ** 2)
    for d, steps in enumerate((range(len(inputs) - 1, -1, -1), range(len(inputs)))):
        U, down = net["U"][d], np.zeros((inputs.shape[1], STATES), np.float32)
        for t in steps:
            h, z, r, new = kept[d][t]
            total = down + to_states[t, :, d * STATES:(d + 1) * STATES]
            raw_new = total * z * (1 - new ** 2)
            through = raw_new @ U[:, 2 * STATES:].T
            raw = np.hstack([total * (new - h) * z * (1 - z), through * h * r * (1 - r), raw_new])
            slopes["W"][d] += inputs[t].T @ raw
            slopes["b"][d] += raw.sum(0)
            slopes["U"][d][:, :2 * STATES] += h.T @ raw[:, :2 * STATES]
            slopes["U"][d][:, 2 * STATES:] += (r * h).T @ raw_new
            down = total * (1 - z) + through * r + raw[:, :2 * STATES] @ U[:, :2 * STATES].T
    return slopes


class ToxicityModel:
    """Scores texts: probability that a text's toxicity label is 1.

    Without training texts of both labels there is nothing to tell them apart by, and every text
    scores almost 0, so none is found toxic.
    """

    def __init__(self, texts: pa.Array, labels: np.ndarray, steps: int = 300, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.scale, self.net = UNTRAINED, initial_network(rng)
        word_rows, gram_rows = [], []
        for _, data, offsets in text_chunks(texts):
            words, grams, starts, number, before = word_codes(data, offsets, Powers())
            bounds = np.append(starts, len(grams))
            for a, b in zip(before[:-1], before[1:]):
                own = np.unique(number[a:b])
                word_rows.append(np.unique(words[own]))
                gram_rows.append(np.unique(np.concatenate([grams[bounds[w]:bounds[w + 1]] for w in own] or [grams[:0]])))
        ratios = bucket_ratios(word_rows, labels), bucket_ratios(gram_rows, labels)
        windows, owners = [np.zeros((0, WINDOW, INPUTS), np.float32)], [np.zeros(0, np.int64)]
        for label in (0, 1):
            self.words, self.grams = (kind[label] for kind in ratios)
            rows = np.flatnonzero(labels == label)
            for found, row in self._windows(texts.take(pa.array(rows))):
                windows.append(found)
                owners.append(rows[row])
        self.words, self.grams = (kind[None] for kind in ratios)
        windows, owners = np.concatenate(windows), np.concatenate(owners)
        # Of a toxic text the most telling window is learned; of others the most telling and some more.
        telling = windows[:, :, 0].max(1) + windows[:, :, 1].max(1)
        best = np.lexsort((-telling, owners))
        best = best[np.unique(owners[best], return_index=True)[1]]
        others = rng.permutation(np.flatnonzero(labels[owners] == 0))[:2 * len(best)]
        chosen = np.concatenate([best, others])
        inputs, targets = windows[chosen].transpose(1, 0, 2), labels[owners[chosen]]
        first, second = ({k: np.zeros_like(v) for k, v in self.net.items()} for _ in range(2))
        for step in range(1, steps + 1 if len(chosen) else 1):
            part = rng.integers(0, len(chosen), 256)
            for name, slope in network_slopes(self.net, inputs[:, part], targets[part]).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope ** 2 - second[name])
                rise = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-6)
                self.net[name] = (self.net[name] - 0.02 * rise).astype(np.float32)
        if 0 < labels.sum() < len(labels):
            highest = np.full(len(labels), -np.inf)
            np.maximum.at(highest, owners, window_logits(self.net, windows))
            self.scale = fit_logistic(highest, labels)

    def _windows(self, texts: pa.Array):
        """Inputs of all windows (window, word, input) and the row of each, chunk by chunk."""
        powers = Powers()
        for first, data, offsets in text_chunks(texts):
            words, grams, starts, number, before = word_codes(data, offsets, powers)
            inputs = np.zeros((len(number) + WINDOW, INPUTS), np.float32)
            if len(words):
                known = self.grams[grams]
                sizes = np.diff(np.append(starts, len(grams)))
                table = np.column_stack([self.words[words], np.maximum.reduceat(known, starts),
                                         np.add.reduceat(known, starts) / sizes, np.ones(len(words))]).astype(np.float32)
                inputs[:len(number)] = table[number]
            lengths = np.diff(before)
            windows = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
            owners = np.repeat(np.arange(len(lengths)), windows)
            begins = (np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE + before[:-1][owners]
            places = begins[:, None] + np.arange(WINDOW)
            taken = inputs[np.minimum(places, len(inputs) - 1)]
            taken[places >= before[1:][owners][:, None]] = 0
            yield taken, first + owners

    def _logits(self, texts: pa.Array) -> np.ndarray:
        best = np.full(len(texts), -np.inf)
        for windows, owners in self._windows(texts):
            if len(owners):
                first = np.flatnonzero(np.diff(owners, prepend=-1))
                best[owners[first]] = np.maximum.reduceat(window_logits(self.net, windows), first)
        return best

    def __call__(self, texts: pa.Array) -> np.ndarray:
        return probability(self._logits(texts), self.scale)


def trained_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic") -> ToxicityModel:
    """A model fitted to a bounded sample of the labelled rows of ``docs``."""
    return ToxicityModel(*labelled_sample(docs, labels, label_col, TRAINING_ROWS, id_col, text_col))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """``id_col, held_out, score, predicted`` for every row of ``docs``.

    Null texts score like empty ones, which form one window without words.
    """
    return scored(docs, trained_model(docs, labels, id_col, text_col, label_col), THRESHOLD, id_col, text_col)


def without_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", **columns: str) -> DataFrame:
    """The rows of ``docs`` that the model does not find toxic, with all their columns.

    All rows stay when ``labels`` has no usable labels of both kinds for them.
    """
    model = trained_model(docs, labels, text_col=text_col, **columns)
    return docs.filter(score_column(docs, model, text_col) < THRESHOLD)
