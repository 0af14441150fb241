"""Language identification by a small recurrent network over bytes.

Two gated recurrent layers read a text in opposite directions; a softmax over
both states labels every byte, and a document's score for a language is the mean
over all its bytes.  The network is trained here, in numpy, by backpropagation
through time.  Texts are read whole, cut into strands that the layers read side
by side; a strand starts a few bytes early, so that its first labels have context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabsynth.llm.word_arrays import slices, text_buffers

UNDETERMINED = "und"
_STRAND, _CONTEXT = 400, 16


def _cell(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of a gated recurrent unit; ``x`` holds the inputs of the update gate, reset gate and candidate."""
    n = h.shape[0]
    s = u @ h
    gates = 0.5 * np.tanh(0.5 * (x[: 2 * n] + s[: 2 * n])) + 0.5
    z, r = gates[:n], gates[n:]
    c = np.tanh(x[2 * n :] + r * s[2 * n :])
    return h + z * (c - h), z, r, c, s[2 * n :]


@dataclass
class ByteTagger:
    """Weights: per direction the inputs of each byte and the recurrent matrix; then the output layer."""

    languages: list[str]
    inputs: np.ndarray  # direction, 3 * units, byte
    recurrent: np.ndarray  # direction, 3 * units, units
    output: np.ndarray  # language, 2 * units + 1

    def states(self, strands: np.ndarray) -> np.ndarray:
        """Both layers' states at every position of ``strands`` (position, strand)."""
        length, n = strands.shape
        units = self.recurrent.shape[2]
        gates = 2 * units
        out = np.ones((length, 2 * units + 1, n), dtype=np.float32)
        halved = np.repeat(np.array([0.5, 1], np.float32), [gates, units])[:, None]  # a sigmoid is a tanh of half its input
        x, s = np.empty((3 * units, n), np.float32), np.empty((3 * units, n), np.float32)
        for d, steps in enumerate((range(length), range(length - 1, -1, -1))):
            inputs, recurrent = self.inputs[d] * halved, self.recurrent[d] * halved
            h = np.zeros((units, n), dtype=np.float32)
            for t in steps:
                np.take(inputs, strands[t], axis=1, out=x, mode="clip")
                np.matmul(recurrent, h, out=s)
                x[:gates] += s[:gates]
                np.tanh(x[:gates], out=x[:gates])
                x[:gates] *= 0.5
                x[:gates] += 0.5
                s[gates:] *= x[units:gates]
                x[gates:] += s[gates:]
                np.tanh(x[gates:], out=x[gates:])
                x[gates:] -= h
                x[gates:] *= x[:units]
                h = np.add(h, x[gates:], out=out[t, d * units : (d + 1) * units])
        return out

    def labels(self, strands: np.ndarray) -> np.ndarray:
        """Probability of each language at every position: (position, language, strand)."""
        scores = self.output @ self.states(strands)
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores


def _gradients(model: ByteTagger, strands: np.ndarray, target: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    length, n = strands.shape
    units = model.recurrent.shape[2]
    kept: list[list] = [[], []]
    states = np.ones((length, 2 * units + 1, n), dtype=np.float32)
    for d in (0, 1):
        h = np.zeros((units, n), dtype=np.float32)
        for t in range(length) if d == 0 else range(length - 1, -1, -1):
            new, *gates = _cell(np.take(model.inputs[d], strands[t], axis=1), h, model.recurrent[d])
            kept[d].append((t, h, *gates))
            states[t, d * units : (d + 1) * units] = h = new
    scores = model.output @ states
    p = np.exp(scores - scores.max(1, keepdims=True))
    p /= p.sum(1, keepdims=True)
    loss = -np.log(p[:, target, np.arange(n)] + 1e-9).mean()
    p[:, target, np.arange(n)] -= 1
    p /= length * n
    g_output = np.einsum("tln,tsn->ls", p, states)
    g_states = model.output.T @ p
    g_inputs, g_recurrent = np.zeros_like(model.inputs), np.zeros_like(model.recurrent)
    for d in (0, 1):
        carried = np.zeros((units, n), dtype=np.float32)
        for t, h, z, r, c, s in reversed(kept[d]):
            g = g_states[t, d * units : (d + 1) * units] + carried
            gc = g * z * (1 - c * c)
            gx = np.concatenate([g * (c - h) * z * (1 - z), gc * s * r * (1 - r), gc])
            gu = np.concatenate([gx[: 2 * units], gc * r])
            g_recurrent[d] += gu @ h.T
            np.add.at(g_inputs[d].T, strands[t], gx.T)
            carried = g * (1 - z) + model.recurrent[d].T @ gu
    return [g_inputs, g_recurrent, g_output], float(loss)


def train(texts: list[bytes], languages: list[str], units: int = 8, steps: int = 400, batch: int = 128, length: int = 64, seed: int = 3) -> ByteTagger:
    """Fit a tagger on random fragments of ``texts``, all languages equally often, with Adam."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    small = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    model = ByteTagger(names, small(2, 3 * units, 256), small(2, 3 * units, units), small(len(names), 2 * units + 1))
    by_name = [[t for t, own in zip(texts, languages) if own == name] for name in names]
    weights = [model.inputs, model.recurrent, model.output]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        target = np.arange(batch) % len(names)
        strands = np.full((length, batch), 0x20, dtype=np.uint8)
        for i, k in enumerate(target):
            text = by_name[k][rng.integers(len(by_name[k]))]
            at = rng.integers(max(1, len(text) - length + 1))
            piece = np.frombuffer(text[at : at + length], np.uint8)
            strands[: len(piece), i] = piece
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, _gradients(model, strands, target)[0], mean, spread):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def document_scores(model: ByteTagger, column: pa.Array) -> np.ndarray:
    """Mean label probabilities over all bytes of each text; rows of zeros for empty ones."""
    data, offsets = text_buffers(column)
    sizes = np.diff(offsets)
    counts = -(-sizes // _STRAND)
    row = np.repeat(np.arange(len(sizes)), counts)
    order = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = offsets[:-1][row] + order * _STRAND
    ends = np.minimum(begins + _STRAND, offsets[1:][row])
    scores = np.zeros((len(sizes), len(model.languages)))
    by_length = np.argsort(ends - begins, kind="stable")
    padded = np.concatenate([data, np.full(1, 0x20, np.uint8)])
    for k in range(0, len(row), 1024):
        own = by_length[k : k + 1024]
        low, high = begins[own], ends[own]
        steps = int((high - low).max()) + 2 * _CONTEXT
        at = low - _CONTEXT + np.arange(steps)[:, None]
        inside = (at >= offsets[:-1][row[own]]) & (at < np.minimum(high + _CONTEXT, offsets[1:][row[own]]))
        p = model.labels(padded[np.where(inside, at, len(data))])
        counted = ((at >= low) & (at < high)).astype(np.float32)
        np.add.at(scores, row[own], np.einsum("tln,tn->nl", p, counted))
    return scores / np.maximum(sizes, 1)[:, None]


def training_texts(docs: DataFrame, per_language: int, max_bytes: int, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple[list[bytes], list[str]]:
    """A fixed random choice of at most ``per_language`` labelled texts each, and of each a random part of ``max_bytes`` characters."""
    labelled = docs.select(F.xxhash64(F.col(id_col), F.length(text_col)).alias("lot"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and length(text) > 0")
    begin = F.pmod("lot", F.greatest(F.length("text") - max_bytes, F.lit(0)) + 1).cast("int") + 1
    labelled = labelled.select("lang", "lot", F.substring("text", begin, F.lit(max_bytes)).alias("part"))
    ranked = labelled.withColumn("place", F.expr("row_number() over (partition by lang order by lot, part)")).where(F.col("place") <= per_language)
    rows = ranked.select("lang", "part").orderBy("lang", "place").collect()
    return [r.part.encode() for r in rows], [r.lang for r in rows]


def holds_letter(text_col: str) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(F.regexp_like(text_col, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(docs: DataFrame, model: ByteTagger | None, text_col: str = "text", lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """Add the most probable language of each whole text, and its probability.

    Texts that are null or hold no letter get ``und`` with score 0, and so do all
    texts if ``model`` is null, for want of labelled ones.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, best = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            has_letter = np.array(batch.column("has_letter").to_pylist(), dtype=bool)
            if model and has_letter.any():
                scores = document_scores(model, batch.column("text").filter(pa.array(has_letter)))
                best[has_letter] = np.clip(scores.max(1), 0, 1)
                for r, k in zip(np.flatnonzero(has_letter).tolist(), scores.argmax(1).tolist()):
                    names[r] = model.languages[k]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names, pa.string()), pa.array(best)], names=["row", "lang", "score"])

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), holds_letter(text_col).alias("has_letter"))
    told = rows.mapInArrow(predict, StructType([StructField("row", docs.schema), StructField("lang", StringType()), StructField("score", DoubleType())]))
    return told.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns], F.col("lang").alias(lang_name), F.col("score").alias(score_name))


def fit_language_model(docs: DataFrame, per_language: int = 500, max_bytes: int = 1000, **columns: str) -> ByteTagger | None:
    """Train on a bounded choice of labelled texts; null if there are none."""
    texts, languages = training_texts(docs, per_language, max_bytes, **columns)
    return train(texts, languages) if texts else None
