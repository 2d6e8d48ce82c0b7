"""Language identification in two steps: the family, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.common import text_bytes, text_slices

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "baltic": ["lt", "lv"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
}
#: Hashed features: runs of three bytes of lower-cased text.
FEATURES = 4096
UNDETERMINED = "und"


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature number at every byte, and where each text's features start and end."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    b = np.append(data, np.zeros(2, np.uint8)).astype(np.uint32)
    grams = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761) >> np.uint32(32 - 12)
    return grams, offsets[:-1], np.maximum(offsets[1:] - 2, offsets[:-1])


def svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by accelerated gradient descent.

    ``y`` is +1 or -1; both classes weigh the same.  The last weight is the bias.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    cost = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(x.dtype)
    rate = 1 / (2 * (cost * (x ** 2).sum(axis=1)).sum() + penalty)
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * (cost * slack * y) @ x)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


@dataclass
class LanguageModel:
    """Weights of all machines: one per family against the rest, one per pair of languages in a family."""

    families: list[str]
    family_weights: np.ndarray
    members: dict[str, list[str]]
    pairs: dict[str, list[tuple[int, int]]]
    pair_weights: dict[str, np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; UNDETERMINED and 0 for texts without a letter."""
        grams, starts, ends = _features(texts)
        size = np.maximum(ends - starts, 1)

        def margins(weights: np.ndarray) -> np.ndarray:
            out = np.empty((len(weights), len(starts)))
            for k, w in enumerate(weights):
                upto = np.append(0.0, np.cumsum(w[:-1][grams], dtype=np.float64))
                out[k] = (upto[ends] - upto[starts]) / size + w[-1]
            return out

        sure = lambda m: 1 / (1 + np.exp(-np.clip(4 * m, -30, 30)))
        family = margins(self.family_weights)
        best = family.argmax(axis=0)
        score = sure(family.max(axis=0)) if len(self.families) > 1 else np.ones(len(starts))
        chosen = np.empty(len(starts), dtype=object)
        for f, name in enumerate(self.families):
            rows, langs = np.flatnonzero(best == f), self.members[name]
            if len(langs) == 1 or not len(rows):
                chosen[rows] = langs[0]
                continue
            votes = np.zeros((len(langs), len(starts)))
            for (a, b), m in zip(self.pairs[name], margins(self.pair_weights[name])):
                votes[a] += sure(m)
                votes[b] += 1 - sure(m)
            chosen[rows] = np.array(langs, dtype=object)[votes[:, rows].argmax(axis=0)]
            score[rows] *= votes[:, rows].max(axis=0) / (len(langs) - 1)
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        return np.where(letters, chosen, UNDETERMINED).tolist(), np.where(letters, score, 0.0)


def learn_languages(docs: DataFrame, most_rows: int = 4000) -> LanguageModel | None:
    """Fit the machines on ``docs`` (``doc_id``, ``text``, ``lang``).

    At most ``most_rows`` texts are used, as many of each language, those with
    the smallest hashes of their ids.  None if no row has a language.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    langs = sorted(r[0] for r in docs.select("lang").distinct().collect())
    if not langs:
        return None
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = docs.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(
        F.col("n") <= max(1, most_rows // len(langs)))
    ids = docs.sparkSession.createDataFrame([(r[0],) for r in ids.select("doc_id").collect()], "doc_id long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(0)):
                grams, starts, ends = _features(texts)
                rows = [(np.bincount(grams[s:e], minlength=FEATURES) / max(e - s, 1)).astype("<f4").tobytes()
                        for s, e in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(at, len(texts)), pa.array(rows, pa.binary())], ["lang", "x"])

    rows = (docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text", "lang")
            .mapInArrow(count, "lang string, x binary").collect())  # most_rows rows of 16 kB at most
    x = np.frombuffer(b"".join(r["x"] for r in rows), dtype="<f4").reshape(-1, FEATURES)
    lang = np.array([r["lang"] for r in rows], dtype=object)
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-6)  # rare features count as much as common ones
    x = x * scale
    home = {code: name for name, codes in FAMILIES.items() for code in codes}
    family = np.array([home.get(code, code) for code in lang], dtype=object)
    families = sorted(set(family))
    fit = lambda rows, y: svm(x[rows], np.where(y[rows], 1.0, -1.0).astype(x.dtype)) * np.append(scale, 1)
    members = {f: sorted(set(lang[family == f])) for f in families}
    pairs = {f: list(combinations(range(len(m)), 2)) for f, m in members.items()}
    return LanguageModel(
        families, np.array([fit(np.arange(len(x)), family == f) for f in families]), members, pairs,
        {f: np.array([fit(np.flatnonzero((lang == members[f][a]) | (lang == members[f][b])), lang == members[f][a])
                      for a, b in pairs[f]]) for f in families})


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every document, from its whole text.

    Texts that are null or have no letter, and all texts if nothing could be
    learned, are ``und`` with score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                found, score = model.predict(texts) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(found, pa.string()),
                                                  pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
