"""Language identification with a string kernel.

Two texts are as similar as their sets of byte n-grams (one to three bytes)
overlap.  Nyström landmarks turn that kernel into a finite feature space, in
which one ridge regression per language separates it from all others.
"""

from __future__ import annotations

import zlib

import numpy as np
import regex
from pyspark.sql import DataFrame

from matframe.llm.texts import labelled_sample, map_texts
from matframe.session import ship_with_tasks

ship_with_tasks(__name__)

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
#: Codes of all n-grams: one byte, then two bytes, then three bytes.
CODES = 256 + 256 ** 2 + 256 ** 3


class Ngrams:
    """Finds the distinct n-grams of a text with a table of last positions."""

    def __init__(self) -> None:
        self.last = np.zeros(CODES, np.int32)

    def of(self, text: str) -> np.ndarray:
        one = np.frombuffer(text.lower().encode(), np.uint8).astype(np.int32)
        two = one[:-1] * 256 + one[1:]
        three = two[:-1] * 256 + one[2:]
        codes = np.concatenate([one, two + 256, three + (256 + 256 ** 2)])
        order = np.arange(len(codes), dtype=np.int32)
        self.last[codes] = order
        return codes[self.last[codes] == order]


def presence(sets: list[np.ndarray], known: np.ndarray) -> np.ndarray:
    """Documents by known n-grams: 1 where the document has the n-gram."""
    out = np.zeros((len(sets), len(known)), np.float32)
    for row, codes in zip(out, sets):
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        row[at[known[at] == codes]] = 1
    return out


def fit_languages(rows: list[tuple[str, str]], landmarks: int, ridge: float) -> dict:
    """Fit on (language, text) rows; every ``k``-th row of the sample is a landmark."""
    grams = Ngrams()
    names = sorted({lang for lang, _ in rows})
    sets = [grams.of(text) for _, text in rows]
    chosen = sets[::max(1, len(sets) // landmarks)]
    known = np.unique(np.concatenate(chosen))
    marks = presence(chosen, known)
    marks /= np.sqrt(marks.sum(1, keepdims=True))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    size = np.sqrt([len(s) for s in sets])[:, None]
    kernel = np.vstack([presence(sets[i:i + 256], known) @ marks.T
                        for i in range(0, len(sets), 256)]) / size
    features = kernel @ whiten
    wanted = np.array([[1.0 if lang == name else -1.0 for name in names] for lang, _ in rows])
    offset = wanted.mean(0)
    weights = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]),
                              features.T @ (wanted - offset))
    return {"names": names, "known": known, "marks": marks.T.copy(), "offset": offset,
            "weights": whiten @ weights}


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 400,
                       landmarks: int = 200, ridge: float = 0.1,
                       keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text in ``docs`` (doc_id, text).

    ``labelled`` (text, lang) supplies the training rows: at most
    ``per_language`` of each language are used, which bounds the fit.  Returns
    the columns ``keep``, lang_pred and score (0 to 1).  A null text, a text without a
    letter, and every text when nothing is labelled, get ``und`` and score 0.
    """
    sample = labelled_sample(labelled.filter(labelled.text.rlike(r"\p{L}")), "lang", per_language)
    rows = sorted(((r.lang, r.text) for r in sample.collect()), key=lambda r: (zlib.crc32(r[1].encode()), r))
    model = docs.sparkSession.sparkContext.broadcast(
        fit_languages(rows, landmarks, ridge) if rows else None)

    def identify(texts):
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        readable = [i for i, text in enumerate(texts) if LETTER.search(text)]
        if model.value is None:
            return found, scores
        if "grams" not in model.value:
            model.value["grams"] = Ngrams()
        names, of = model.value["names"], model.value["grams"].of
        for start in range(0, len(readable), 256):
            part = readable[start:start + 256]
            sets = [of(texts[i]) for i in part]
            kernel = presence(sets, model.value["known"]) @ model.value["marks"]
            kernel /= np.sqrt([len(s) for s in sets])[:, None]
            margins = kernel @ model.value["weights"] + model.value["offset"]
            best = margins.argmax(1)
            scores[part] = np.clip((margins.max(1) + 1) / 2, 0, 1)
            for i, k in zip(part, best.tolist()):
                found[i] = names[k]
        return found, scores

    return map_texts(docs, identify, "lang_pred string, score double", keep)
