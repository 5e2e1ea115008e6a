"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in both directions, labels every byte with a language
distribution, and the document's distribution is the mean over its bytes.  It is
trained in NumPy by backpropagation through time on a bounded sample of labelled
documents; scoring runs in Spark tasks over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.config import ship_package
from kestrel.llm import words
from kestrel.sources.tables import read_table

#: The network sees a text in stretches of so many bytes, each with a fresh state.
STRETCH = 64
HIDDEN = 16
#: Labelled documents of each language used for training, about, and the characters taken of each.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 384
UNDETERMINED = "und"

# Letters by case-folded byte; everything else in ASCII reads as one blank.
_SYMBOL = np.where(words._LETTER, words._FOLDED, 32).astype(np.uint8)


def _stretches(text: np.ndarray) -> np.ndarray:
    """The text's symbols as rows of ``STRETCH``; the last row is filled up with blanks (0)."""
    rows = np.zeros((-(-len(text) // STRETCH), STRETCH), np.uint8)
    rows.reshape(-1)[:len(text)] = _SYMBOL[text]
    return rows


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign, in place: shaped like tanh, and several times cheaper."""
    x /= 1 + np.abs(x)
    return x


def _run(x: np.ndarray, table: np.ndarray, back: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Hidden states of one direction, ``(time, row, unit)``.  ``x`` is ``(time, row)``.

    ``table`` has the input part of the update gate, reset gate and candidate
    for each byte, ``(3, 256, unit)``, and ``back`` the recurrent part.
    """
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    states = np.empty((*x.shape, HIDDEN), np.float32)
    for t, symbols in enumerate(x):
        update, reset, new = (part.take(symbols, 0) for part in table)
        for gate, recurrent in ((update, back[0]), (reset, back[1])):
            gate += h @ recurrent
            _squash(gate)
            gate += 1
            gate *= np.float32(0.5)
        past = h @ back[2]
        new += reset * past
        _squash(new)
        if keep is not None:
            keep.append((h, update, reset, new, past))
        h = np.subtract(h, new, out=states[t])
        h *= update
        h += new
    return states


def _run_back(x: np.ndarray, back: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``table`` and ``back`` from those of the states."""
    d_back, d_h = np.zeros_like(back), np.zeros_like(d_states[0])
    d_inputs = np.empty((3, *x.shape, HIDDEN), np.float32)
    slope = lambda gate: np.float32(0.5) * (1 - np.abs(2 * gate - 1)) ** 2
    for t in range(len(x) - 1, -1, -1):
        before, update, reset, new, past = kept[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - update) * (1 - np.abs(new)) ** 2
        d_inputs[:, t] = d_past = np.stack([d_h * (before - new) * slope(update), d_new * past * slope(reset), d_new])
        d_past[2] *= reset
        d_back += before.T @ d_past
        d_h = d_h * update + (d_past @ back.transpose(0, 2, 1)).sum(0)
    one_hot = np.zeros((x.size, 256), np.float32)
    one_hot[np.arange(x.size), x.reshape(-1)] = 1
    return one_hot.T @ d_inputs.reshape(3, -1, HIDDEN), d_back


@dataclass
class ByteLabeller:
    """A trained network: its languages and weights."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def label_bytes(self, rows: np.ndarray) -> np.ndarray:
        """Language distribution at each byte of ``(row, byte)``: ``(byte, row, language)``."""
        w, x = self.weights, np.ascontiguousarray(rows.T)
        scores = _run(x, w["table_f"], w["back_f"]) @ w["out_f"] + w["bias"]
        scores += (_run(x[::-1], w["table_b"], w["back_b"]) @ w["out_b"])[::-1]
        np.exp(scores - scores.max(-1, keepdims=True), out=scores)
        scores /= scores.sum(-1, keepdims=True)
        return scores

    def score_texts(self, column: pa.Array) -> np.ndarray:
        """Mean distribution over all bytes of each text of a ``string_column``; zeros for an empty text."""
        data, at = words.text_bytes(column)
        rows = [_stretches(data[a:b]) for a, b in zip(at[:-1], at[1:])]
        totals = np.zeros((len(rows), len(self.languages)))
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        together = np.concatenate(rows) if rows else np.zeros((0, STRETCH), np.uint8)
        for start in range(0, len(together), 1024):
            part = together[start:start + 1024]
            sums = np.einsum("trl,tr->rl", self.label_bytes(part), (part.T != 0).astype(np.float32))
            np.add.at(totals, owner[start:start + 1024], sums)
        return totals / np.maximum(np.diff(at), 1)[:, None]


def train(samples: list[tuple[str, str]], epochs: int = 4, batch: int = 128, rate: float = 0.01, seed: int = 5) -> ByteLabeller:
    """Fits a network to ``(language, text)`` samples with Adam.  Every byte carries its text's language."""
    languages = sorted({language for language, _ in samples})
    cut = [(_stretches(np.frombuffer(text.encode(), np.uint8)), languages.index(language)) for language, text in samples if text]
    rng = np.random.default_rng(seed)
    uniform = lambda *shape: rng.uniform(-0.3, 0.3, shape).astype(np.float32)
    w = {f"{name}_{side}": uniform(*shape) for side in "fb"
         for name, shape in (("table", (3, 256, HIDDEN)), ("back", (3, HIDDEN, HIDDEN)), ("out", (HIDDEN, len(languages))))}
    w["bias"] = np.zeros(len(languages), np.float32)
    model = ByteLabeller(languages, w)
    if not cut:
        return model
    rows, labels = np.concatenate([r for r, _ in cut]), np.repeat([y for _, y in cut], [len(r) for r, _ in cut])
    first, second, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            x, y = np.ascontiguousarray(rows[chosen].T), labels[chosen]
            kept_f, kept_b = [], []
            states_f, states_b = _run(x, w["table_f"], w["back_f"], kept_f), _run(x[::-1], w["table_b"], w["back_b"], kept_b)
            scores = states_f @ w["out_f"] + states_b[::-1] @ w["out_b"] + w["bias"]
            scores = np.exp(scores - scores.max(-1, keepdims=True))
            error = scores / scores.sum(-1, keepdims=True)
            error[:, np.arange(len(y)), y] -= 1
            error *= (x != 0)[..., None] / np.float32(max(1, (x != 0).sum()))
            flat = error.reshape(-1, len(languages))
            g = {"bias": flat.sum(0), "out_f": states_f.reshape(-1, HIDDEN).T @ flat, "out_b": states_b[::-1].reshape(-1, HIDDEN).T @ flat}
            g["table_f"], g["back_f"] = _run_back(x, w["back_f"], kept_f, error @ w["out_f"].T)
            g["table_b"], g["back_b"] = _run_back(x[::-1], w["back_b"], kept_b, (error @ w["out_b"].T)[::-1])
            step += 1
            for k, grad in g.items():
                first[k] += 0.1 * (grad - first[k])
                second[k] += 0.001 * (grad * grad - second[k])
                w[k] -= (rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def labelled_sample(documents: DataFrame, may_learn: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, str]]:
    """About ``per_language`` stretches of text of each language, chosen by hash from all labelled documents."""
    labelled = documents.filter(may_learn & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return []
    rates = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))])
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.lit("start"), "doc_id"), room) + 1
    return [(r["lang"], r["part"]) for r in labelled.filter(chance < F.try_element_at(rates, F.col("lang")))
            .select("lang", F.substr("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("part")).sort("lang", "part").collect()]


def predict_languages(spark: SparkSession, documents: DataFrame, may_learn: Column) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1, the language's share of probability over all bytes).

    The model is trained on rows where ``may_learn`` holds and ``lang`` is not
    null; predictions use the text alone.  Null texts and texts without a letter
    get ``und`` with score 0, and so does everything if there is nothing to learn
    from.  All columns stay; existing ones named ``lang_pred`` or ``score`` are
    replaced.  Repeated rows are scored alike, and any length of text is read whole.
    """
    ship_package(spark)
    model = train(labelled_sample(documents, may_learn))
    columns = [c for c in documents.columns if c not in ("lang_pred", "score")]
    source = documents.select(*columns, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    schema = documents.select(*columns).schema.add("lang_pred", "string").add("score", "double")

    def predict(batches):
        for batch in batches:
            for start, stop in words.pieces(words.string_column(batch.column("text"))):
                part = batch.slice(start, stop - start)
                letters = part.column("_letters").to_numpy(zero_copy_only=False)
                names, best = np.full(part.num_rows, UNDETERMINED, object), np.zeros(part.num_rows)
                if model.languages and letters.any():
                    scores = model.score_texts(words.string_column(part.column("text")).filter(pa.array(letters)))
                    names[letters] = np.array(model.languages, object)[scores.argmax(1)]
                    best[letters] = np.minimum(scores.max(1), 1.0)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(names, pa.string()), pa.array(best)],
                                                 [*columns, "lang_pred", "score"])

    return source.mapInArrow(predict, schema)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter of them is held out from training."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return (predict_languages(spark, documents, ~held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang")
            .select("doc_id", "held_out", "lang_pred", "score"))
