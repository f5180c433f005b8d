"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes forwards and backwards and labels every position; the
mean of the positions' probabilities decides for the document.  It is small, so plain
numpy trains it by backpropagation through time and runs it inside Spark's tasks.  Texts
of any length are read whole, in windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.shared import read_table

UNDETERMINED = "und"
HIDDEN, WINDOW = 8, 48
#: Distinct labelled texts of each language, at most, that the network learns from.
TEXTS_PER_LANGUAGE = 500
STEPS, BATCH, RATE = 500, 256, 0.02
#: Windows read side by side.
SIDE_BY_SIDE = 4096


def windows(text: str) -> np.ndarray:
    """The text's lower-case bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8)
    return np.append(data, np.zeros(-len(data) % WINDOW, np.uint8)).reshape(-1, WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Network:
    """Weights by name: ``x0``/``x1`` from bytes, ``h0``/``h1`` from states (0 forwards, 1 backwards), ``out``, ``bias``."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def fresh(cls, languages: int, hidden: int = HIDDEN, seed: int = 0, kind: type = np.float32) -> Network:
        rng = np.random.default_rng(seed)
        shapes = {"x0": (256, 3 * hidden), "x1": (256, 3 * hidden), "h0": (hidden, 3 * hidden), "h1": (hidden, 3 * hidden), "out": (2 * hidden, languages), "bias": (languages,)}
        return cls({name: rng.normal(0, 0.3, shape).astype(kind) for name, shape in shapes.items()})

    def states(self, data: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
        """State after each position, reading forwards (0) or backwards (1).  ``data``: position by window."""
        from_byte, from_state = self.weights[f"x{way}"], self.weights[f"h{way}"]
        size = len(from_state)
        state = np.zeros((data.shape[1], size), from_state.dtype)
        found = np.empty((*data.shape, size), from_state.dtype)
        for at in range(len(data))[:: -1 if way else 1]:
            own, old = from_byte[data[at]], state @ from_state
            gates = _sigmoid(own[:, : 2 * size] + old[:, : 2 * size])
            keep, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(own[:, 2 * size :] + reset * old[:, 2 * size :])
            if trace is not None:
                trace.append((at, state, keep, reset, new, old[:, 2 * size :]))
            state = new + keep * (state - new)
            found[at] = state
        return found

    def probabilities(self, both: np.ndarray) -> np.ndarray:
        scores = both @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores

    def label(self, rows: np.ndarray) -> np.ndarray:
        """For each window, the sum of its positions' probabilities."""
        data = np.ascontiguousarray(rows.T)
        found = self.probabilities(np.concatenate([self.states(data, 0), self.states(data, 1)], axis=-1))
        return np.einsum("pwc,pw->wc", found, (data > 0).astype(found.dtype))

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over all positions, and its gradient, back through time."""
        data, traces = np.ascontiguousarray(rows.T), ([], [])
        both = np.concatenate([self.states(data, way, traces[way]) for way in (0, 1)], axis=-1)
        found, real = self.probabilities(both), data > 0
        each = np.broadcast_to(np.arange(len(labels)), data.shape)
        positions = np.arange(len(data))[:, None]
        loss = -float(np.log(found[positions, each, labels] + 1e-12)[real].mean())
        error = found
        error[positions, each, labels] -= 1
        error *= (real / real.sum())[..., None].astype(error.dtype)
        down = error @ self.weights["out"].T
        result = {"out": np.einsum("pwh,pwc->hc", both, error, optimize=True), "bias": error.sum(axis=(0, 1))}
        for way, trace in enumerate(traces):
            weights = self.weights[f"h{way}"]
            size = len(weights)
            back, total = np.zeros_like(trace[0][1]), np.zeros_like(weights)
            by_byte = np.empty((*data.shape, 3 * size), weights.dtype)
            for at, state, keep, reset, new, old in reversed(trace):
                back = back + down[at, :, way * size : (way + 1) * size]
                to_new = back * (1 - keep) * (1 - new**2)
                to_keep = back * (state - new) * keep * (1 - keep)
                to_reset = to_new * old * reset * (1 - reset)
                by_byte[at] = np.concatenate([to_keep, to_reset, to_new], axis=1)
                to_old = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                total += state.T @ to_old
                back = back * keep + to_old @ weights.T
            flat, columns = data.ravel(), by_byte.reshape(-1, 3 * size).T
            result[f"x{way}"] = np.stack([np.bincount(flat, column, 256) for column in columns], axis=1)
            result[f"h{way}"] = total
        return loss, result


def train(texts: list[str], labels: list[int], languages: int, steps: int = STEPS, seed: int = 1) -> Network:
    """A network fitted by Adam to windows of the texts, as many from each language."""
    rng, network = np.random.default_rng(seed), Network.fresh(languages)
    rows = [windows(text) for text in texts]
    by_language = [np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == language]) for language in range(languages)]
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in network.weights.items()}
    for step in range(1, steps + 1):
        wanted = rng.integers(0, languages, BATCH)
        batch = np.stack([by_language[y][rng.integers(len(by_language[y]))] for y in wanted])
        _, gradient = network.gradients(batch, wanted)
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, (mean, square) in moments.items():
            mean += 0.1 * (gradient[name] - mean)
            square += 0.01 * (gradient[name] ** 2 - square)
            network.weights[name] -= (rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return network


def _labelled(network: Network | None, languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = np.zeros((batch.num_rows, max(1, len(languages))))
            waiting, owners, count = [], [], 0

            def read() -> None:
                rows, owner = np.concatenate(waiting), np.concatenate(owners)
                for at in range(0, len(rows), SIDE_BY_SIDE):
                    np.add.at(totals, owner[at : at + SIDE_BY_SIDE], network.label(rows[at : at + SIDE_BY_SIDE]))

            for row, text in enumerate(batch["text"]):
                text = text.as_py() or ""
                if network is None or not any(map(str.isalpha, text)):
                    continue
                waiting.append(windows(text))
                owners.append(np.full(len(waiting[-1]), row))
                count += len(waiting[-1])
                if count >= SIDE_BY_SIDE:
                    read()
                    waiting, owners, count = [], [], 0
            if waiting:
                read()
            known, best = totals.sum(axis=1), totals.argmax(axis=1)
            found = [languages[i] if n else UNDETERMINED for i, n in zip(best, known, strict=True)]
            score = np.where(known > 0, totals.max(axis=1) / np.maximum(known, 1e-9), 0.0)
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every input row.

    Learns from ``text`` and ``lang`` of the rows where ``learn_from`` holds (all by
    default): up to ``TEXTS_PER_LANGUAGE`` distinct texts of each language, picked by a hash.
    Texts that are null or have no letter get ``und`` and score 0, and so do all texts if
    there is nothing to learn from.  Null ids and repeated rows stay; other columns are ignored.
    """
    known = docs.filter(learn_from) if learn_from is not None else docs
    known = known.filter(F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    known = known.select("lang", "text", F.xxhash64("text").alias("hash"))
    # Copies count once, and only hashes are ranked, so no text is shuffled that isn't picked.
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    ranked = known.select("lang", "hash").distinct().withColumn("nth", nth).filter(F.col("nth") <= TEXTS_PER_LANGUAGE)
    picked = known.join(F.broadcast(ranked.drop("nth")), ["lang", "hash"]).dropDuplicates(["lang", "hash"])
    picked = sorted((r["lang"], r["hash"], r["text"]) for r in picked.collect())
    languages, network = sorted({lang for lang, _, _ in picked}), None
    if languages:
        network = train([text for _, _, text in picked], [languages.index(lang) for lang, _, _ in picked], len(languages))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_labelled(network, languages), f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all ``documents``, learnt from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(read_table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
